SELECT transaction_id, user_id, amount, merchant,
       CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
            THEN try_cast(replace(regexp_replace("timestamp", 'Z$', ''), 'T', ' ') AS TIMESTAMP)
       END AS transaction_timestamp,
       is_fraud, payment_method, location, device_id
FROM txn_records
WHERE transaction_id IS NOT NULL
