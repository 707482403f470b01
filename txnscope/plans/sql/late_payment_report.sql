WITH {{decoded_messages}},
arrived AS (
  SELECT f_time AS happened, f_amount AS amount,
         max(f_time) OVER (ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS latest
  FROM judged
  WHERE f_transaction_id IS NOT NULL AND f_amount > 0 AND f_time IS NOT NULL
),
judged_late AS (
  SELECT *, coalesce(happened < latest - to_minutes(delay_minutes), false) AS is_late
  FROM arrived, (SELECT unnest([10, 15, 30, 60]) AS delay_minutes)
)
SELECT CAST(happened AS DATE) AS event_date, delay_minutes, count(*) AS payments,
       count(*) FILTER (is_late) AS late_payments, coalesce(sum(amount) FILTER (is_late), 0) AS late_amount
FROM judged_late
GROUP BY ALL
