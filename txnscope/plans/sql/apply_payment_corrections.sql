SELECT transaction_id, user_id, amount, merchant, "timestamp", is_fraud, payment_method, location, device_id, loaded_at
FROM txn_records
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY transaction_id
  ORDER BY loaded_at DESC, amount DESC NULLS LAST, user_id DESC NULLS LAST, merchant DESC NULLS LAST,
           "timestamp" DESC NULLS LAST, is_fraud DESC NULLS LAST, payment_method DESC NULLS LAST,
           location DESC NULLS LAST, device_id DESC NULLS LAST) = 1
