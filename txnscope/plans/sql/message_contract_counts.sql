WITH {{decoded_messages}},
reasons AS (
  SELECT is_object AND f_transaction_id IS NOT NULL AND f_user_id IS NOT NULL AND f_amount IS NOT NULL
         AND f_timestamp IS NOT NULL AND f_is_fraud IS NOT NULL AND f_time IS NOT NULL AND f_amount > 0 AS ok
  FROM judged
)
SELECT count(*) FILTER (WHERE ok) AS valid_rows, count(*) FILTER (WHERE NOT coalesce(ok, false)) AS rejected_rows
FROM reasons
