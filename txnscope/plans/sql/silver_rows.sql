-- Silver rows from the raw payment relation: valid rows, parsed event time,
-- time, location and amount features.  Included by the other statements.
silver AS (
  SELECT transaction_id, user_id, amount,
         CASE WHEN amount < 10 THEN 'micro' WHEN amount < 100 THEN 'small'
              WHEN amount < 1000 THEN 'medium' WHEN amount < 10000 THEN 'large'
              ELSE 'enterprise' END AS amount_category,
         coalesce(amount > 1000, false) AS is_high_value,
         merchant, payment_method, location,
         string_split(location, ', ')[1] AS city,
         string_split(location, ', ')[2] AS country,
         device_id, is_fraud,
         t AS timestamp_parsed,
         CAST(t AS DATE) AS transaction_date,
         CAST(hour(t) AS INTEGER) AS transaction_hour,
         CAST(dayofweek(t) + 1 AS INTEGER) AS transaction_day_of_week,
         coalesce(dayofweek(t) IN (0, 6), false) AS is_weekend,
         loaded_at
  FROM (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
                THEN try_cast(replace(regexp_replace("timestamp", 'Z$', ''), 'T', ' ') AS TIMESTAMP)
           END AS t
    FROM txn_records
  ) r
  WHERE transaction_id IS NOT NULL AND amount > 0
)
