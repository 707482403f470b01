SELECT count(*) AS "rows",
       count(*) FILTER (WHERE is_fraud = 1) AS positives,
       (count(*) FILTER (WHERE is_fraud = 1)) / count(*) AS fraud_rate,
       count(*) FILTER (WHERE row_id IS NOT NULL AND amount IS NOT NULL AND transaction_hour IS NOT NULL
                          AND is_weekend IS NOT NULL AND is_high_value IS NOT NULL AND fraud_score IS NOT NULL
                          AND payment_method_code IS NOT NULL AND user_tx_count IS NOT NULL
                          AND device_age_days IS NOT NULL AND is_fraud IS NOT NULL) AS complete_rows,
       CAST(8 AS INTEGER) AS feature_count
FROM feature_rows
