WITH {{silver_rows}},
w AS (
  SELECT *, time_bucket(INTERVAL 10 MINUTE, timestamp_parsed) AS window_start
  FROM silver WHERE timestamp_parsed IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, merchant, payment_method, country,
       count(*) AS transaction_count, sum(amount) AS total_amount,
       count(*) FILTER (WHERE is_fraud) AS fraud_count,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT device_id) AS unique_devices,
       (count(*) FILTER (WHERE is_fraud)) / count(*) * 100 AS fraud_rate
FROM w
GROUP BY window_start, merchant, payment_method, country
HAVING window_start + INTERVAL 10 MINUTE <= (SELECT max(timestamp_parsed) FROM silver) - INTERVAL 10 MINUTE
