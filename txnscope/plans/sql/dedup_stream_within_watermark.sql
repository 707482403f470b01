WITH {{decoded_messages}}, {{message_silver_rows}},
firsts AS (
  SELECT transaction_id, any_value(user_id) AS user_id, any_value(timestamp_parsed) AS timestamp_parsed
  FROM silver WHERE timestamp_parsed IS NOT NULL
  GROUP BY transaction_id
),
w AS (
  SELECT *, time_bucket(INTERVAL 10 MINUTE, timestamp_parsed) AS window_start FROM firsts
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS "rows", count(DISTINCT user_id) AS users
FROM w
GROUP BY window_start
HAVING window_start + INTERVAL 10 MINUTE <= (SELECT max(timestamp_parsed) FROM silver) - INTERVAL 10 MINUTE
