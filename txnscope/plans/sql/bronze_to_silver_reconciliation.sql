WITH {{decoded_messages}}
SELECT CAST("timestamp" AS DATE) AS broker_date,
       count(*) AS bronze_rows,
       count(*) FILTER (WHERE NOT is_object) AS undecodable,
       count(*) FILTER (WHERE is_object AND f_transaction_id IS NULL) AS null_id,
       count(*) FILTER (WHERE is_object AND f_transaction_id IS NOT NULL AND NOT coalesce(f_amount > 0, false)) AS bad_amount,
       count(*) FILTER (WHERE is_object AND f_transaction_id IS NOT NULL AND coalesce(f_amount > 0, false)) AS kept,
       count(*) FILTER (WHERE is_object AND f_transaction_id IS NOT NULL AND coalesce(f_amount > 0, false)
                        AND f_time IS NULL) AS bad_time
FROM judged
GROUP BY 1
