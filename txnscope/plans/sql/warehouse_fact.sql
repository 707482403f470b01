WITH staged AS (
  SELECT transaction_id, user_id, amount, merchant,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
              THEN try_cast(replace(regexp_replace("timestamp", 'Z$', ''), 'T', ' ') AS TIMESTAMP)
         END AS transaction_timestamp,
         is_fraud, payment_method, location
  FROM txn_records
  WHERE transaction_id IS NOT NULL
)
SELECT transaction_id, user_id, amount, merchant, transaction_timestamp, is_fraud, payment_method, location,
       CASE WHEN amount > 500 THEN 'high' WHEN amount > 100 THEN 'medium' ELSE 'low' END AS amount_category,
       CAST(hour(transaction_timestamp) AS INTEGER) AS transaction_hour
FROM staged
