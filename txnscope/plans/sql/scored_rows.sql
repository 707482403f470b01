-- Silver rows with 30-minute user velocity and rule points.  Included by the
-- scoring statements after silver_rows.
per_second AS (
  SELECT user_id, CAST(floor(epoch(timestamp_parsed)) AS BIGINT) AS sec, count(*) AS n
  FROM silver WHERE user_id IS NOT NULL AND timestamp_parsed IS NOT NULL
  GROUP BY ALL
),
velocity AS (
  SELECT user_id, sec,
         sum(n) OVER (PARTITION BY user_id ORDER BY sec RANGE BETWEEN 1800 PRECEDING AND CURRENT ROW) AS cnt
  FROM per_second
),
with_velocity AS (
  SELECT s.*, CAST(v.cnt AS BIGINT) AS tx_count_30min, v.cnt > 5 AS is_high_velocity
  FROM silver s
  LEFT JOIN velocity v
    ON s.user_id = v.user_id AND CAST(floor(epoch(s.timestamp_parsed)) AS BIGINT) = v.sec
),
pointed AS (
  SELECT *,
         CAST((CASE WHEN is_fraud THEN 50 ELSE 0 END)
            + (CASE WHEN amount > 5000 THEN 30 ELSE 0 END)
            + (CASE WHEN payment_method = 'crypto' THEN 20 ELSE 0 END)
            + (CASE WHEN country IN ('Nigeria', 'Russia', 'China') THEN 15 ELSE 0 END)
            + (CASE WHEN transaction_hour >= 23 OR transaction_hour <= 5 THEN 10 ELSE 0 END)
            + (CASE WHEN is_weekend THEN 5 ELSE 0 END)
            + (CASE WHEN is_high_velocity THEN 25 ELSE 0 END) AS INTEGER) AS fraud_score
  FROM with_velocity
),
scored AS (
  SELECT *,
         CASE WHEN fraud_score >= 75 THEN 'CRITICAL' WHEN fraud_score >= 50 THEN 'HIGH'
              WHEN fraud_score >= 25 THEN 'MEDIUM' WHEN fraud_score >= 10 THEN 'LOW'
              ELSE 'MINIMAL' END AS risk_level,
         fraud_score >= 50 AS requires_review
  FROM pointed
)
