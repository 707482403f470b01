WITH {{decoded_messages}}
SELECT CASE WHEN key IS NOT NULL THEN decode(key) END AS kafka_key,
       f_transaction_id AS transaction_id, f_user_id AS user_id, f_amount AS amount,
       CASE WHEN json_type(obj, '$.merchant') = 'VARCHAR' THEN json_extract_string(obj, '$.merchant') END AS merchant,
       f_timestamp AS "timestamp", f_is_fraud AS is_fraud,
       CASE WHEN json_type(obj, '$.payment_method') = 'VARCHAR' THEN json_extract_string(obj, '$.payment_method') END AS payment_method,
       CASE WHEN json_type(obj, '$.location') = 'VARCHAR' THEN json_extract_string(obj, '$.location') END AS location,
       CASE WHEN json_type(obj, '$.device_id') = 'VARCHAR' THEN json_extract_string(obj, '$.device_id') END AS device_id,
       topic, "partition", "offset", "timestamp" AS kafka_timestamp,
       CAST(now() AS TIMESTAMP) AS processing_time, CAST(now() AS DATE) AS processing_date
FROM judged
