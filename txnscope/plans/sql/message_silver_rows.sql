-- Silver rows cleaned from the decoded topic records.  Included after
-- decoded_messages.
silver AS (
  SELECT f_transaction_id AS transaction_id, f_user_id AS user_id, f_amount AS amount,
         CASE WHEN json_type(obj, '$.merchant') = 'VARCHAR' THEN json_extract_string(obj, '$.merchant') END AS merchant,
         CASE WHEN json_type(obj, '$.payment_method') = 'VARCHAR' THEN json_extract_string(obj, '$.payment_method') END AS payment_method,
         CASE WHEN json_type(obj, '$.location') = 'VARCHAR' THEN json_extract_string(obj, '$.location') END AS location,
         CASE WHEN json_type(obj, '$.device_id') = 'VARCHAR' THEN json_extract_string(obj, '$.device_id') END AS device_id,
         f_is_fraud AS is_fraud, f_time AS timestamp_parsed
  FROM judged
  WHERE f_transaction_id IS NOT NULL AND f_amount > 0
),
silver_features AS (
  SELECT *, coalesce(amount > 1000, false) AS is_high_value,
         string_split(location, ', ')[2] AS country
  FROM silver
)
