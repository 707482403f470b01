WITH {{silver_rows}},
w AS (
  SELECT s.*, time_bucket(INTERVAL 5 MINUTE, timestamp_parsed) - INTERVAL 1 MINUTE * o AS window_start
  FROM silver s, (SELECT unnest([0, 5, 10]) AS o) offs
  WHERE timestamp_parsed IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, merchant, payment_method,
       count(*) AS total_transactions, sum(amount) AS total_revenue, stddev_samp(amount) AS amount_stddev,
       count(*) FILTER (WHERE is_fraud) AS fraud_count,
       count(DISTINCT user_id) AS unique_customers, count(DISTINCT device_id) AS unique_devices,
       (count(*) FILTER (WHERE is_fraud)) / count(*) * 100 AS fraud_rate,
       CAST(count(DISTINCT device_id) AS DOUBLE) / nullif(count(DISTINCT user_id), 0) AS avg_devices_per_user
FROM w
GROUP BY window_start, merchant, payment_method
HAVING window_start + INTERVAL 15 MINUTE <= (SELECT max(timestamp_parsed) FROM silver) - INTERVAL 15 MINUTE
