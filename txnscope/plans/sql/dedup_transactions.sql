WITH {{silver_rows}},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY timestamp_parsed ASC NULLS LAST, loaded_at ASC,
                                        user_id NULLS FIRST, amount NULLS FIRST, merchant NULLS FIRST,
                                        payment_method NULLS FIRST, is_fraud NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY transaction_id) AS copies
  FROM silver
)
SELECT transaction_id, user_id, amount, merchant, payment_method, is_fraud, timestamp_parsed, loaded_at,
       CAST(copies AS BIGINT) AS copies
FROM ranked WHERE rn = 1
