WITH {{silver_rows}},
paid AS (
  SELECT user_id, device_id, timestamp_parsed, CAST(floor(epoch(timestamp_parsed)) AS BIGINT) AS sec
  FROM silver WHERE user_id IS NOT NULL AND timestamp_parsed IS NOT NULL
),
in_use AS (
  SELECT s.user_id, s.sec, count(DISTINCT p.device_id) AS devices
  FROM (SELECT DISTINCT user_id, sec FROM paid) s
  JOIN paid p ON p.user_id = s.user_id AND p.sec BETWEEN s.sec - 3600 AND s.sec
  GROUP BY ALL
)
SELECT user_id, max(devices) AS most_devices, max(devices) > 3 AS is_multi_device,
       count(*) FILTER (devices > 3) AS flagged_payments,
       min(timestamp_parsed) FILTER (devices > 3) AS first_flagged_at
FROM paid JOIN in_use USING (user_id, sec)
GROUP BY user_id
