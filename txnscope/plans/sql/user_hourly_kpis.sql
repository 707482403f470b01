WITH {{silver_rows}},
w AS (
  SELECT *, time_bucket(INTERVAL 1 HOUR, timestamp_parsed) AS window_start
  FROM silver WHERE timestamp_parsed IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, user_id, country,
       count(*) AS transaction_count, sum(amount) AS total_spent, avg(amount) AS avg_amount_per_transaction,
       count(DISTINCT merchant) AS unique_merchants, count(DISTINCT payment_method) AS unique_payment_methods,
       count(DISTINCT device_id) AS unique_devices_used, max(amount) AS largest_transaction,
       count(*) FILTER (WHERE is_fraud) AS fraud_transactions,
       count(*) FILTER (WHERE is_weekend) AS weekend_transactions,
       count(DISTINCT device_id) > 3 OR count(*) FILTER (WHERE is_fraud) > 0 OR count(*) > 20 AS is_suspicious,
       CAST(count(*) FILTER (WHERE is_weekend) AS DOUBLE) / count(*) AS weekend_ratio,
       CAST(now() AS TIMESTAMP) AS aggregation_timestamp
FROM w
GROUP BY window_start, user_id, country
