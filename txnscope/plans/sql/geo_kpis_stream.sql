WITH {{silver_rows}},
w AS (
  SELECT *, time_bucket(INTERVAL 30 MINUTE, timestamp_parsed) AS window_start
  FROM silver WHERE timestamp_parsed IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 30 MINUTE AS window_end, country, city,
       count(*) AS transaction_volume, sum(amount) AS total_value,
       count(DISTINCT user_id) AS active_users, count(DISTINCT merchant) AS active_merchants,
       (count(*) FILTER (WHERE is_fraud)) / count(*) * 100 AS fraud_percentage,
       (count(*) FILTER (WHERE amount_category = 'enterprise')) / count(*) * 100 AS enterprise_percentage,
       sum(amount) / nullif(count(DISTINCT user_id), 0) AS avg_value_per_user
FROM w
GROUP BY window_start, country, city
HAVING window_start + INTERVAL 30 MINUTE <= (SELECT max(timestamp_parsed) FROM silver) - INTERVAL 30 MINUTE
