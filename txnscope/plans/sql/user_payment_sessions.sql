WITH {{silver_rows}},
paid AS (
  SELECT *, lag(timestamp_parsed) OVER (PARTITION BY user_id ORDER BY timestamp_parsed) AS before
  FROM silver WHERE user_id IS NOT NULL AND timestamp_parsed IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (before IS NULL OR timestamp_parsed > before + INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_id ORDER BY timestamp_parsed) AS session
  FROM paid
)
SELECT user_id, min(timestamp_parsed) AS session_start, max(timestamp_parsed) AS session_end,
       count(*) AS transaction_count, sum(amount) AS total_spent, count(DISTINCT merchant) AS unique_merchants,
       count(DISTINCT device_id) AS unique_devices, count(DISTINCT country) AS unique_countries
FROM numbered
GROUP BY user_id, session
HAVING max(timestamp_parsed) + INTERVAL 30 MINUTE <= (SELECT max(timestamp_parsed) FROM paid) - INTERVAL 10 MINUTE
