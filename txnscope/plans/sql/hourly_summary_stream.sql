WITH {{silver_rows}},
w AS (
  SELECT *, time_bucket(INTERVAL 1 HOUR, timestamp_parsed) AS window_start
  FROM silver WHERE timestamp_parsed IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS total_transactions, sum(amount) AS total_volume,
       count(DISTINCT user_id) AS total_users, count(DISTINCT merchant) AS total_merchants,
       count(DISTINCT device_id) AS total_devices, count(DISTINCT country) AS countries_active,
       count(*) FILTER (WHERE is_fraud) AS fraud_transactions,
       count(*) FILTER (WHERE payment_method = 'crypto') AS crypto_tx,
       (count(*) FILTER (WHERE is_fraud)) / count(*) * 100 AS platform_fraud_rate,
       CAST(count(*) AS DOUBLE) / nullif(count(DISTINCT user_id), 0) AS avg_transactions_per_user
FROM w
GROUP BY window_start
HAVING window_start + INTERVAL 1 HOUR <= (SELECT max(timestamp_parsed) FROM silver) - INTERVAL 1 HOUR
