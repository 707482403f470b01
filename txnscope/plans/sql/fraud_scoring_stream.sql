WITH {{silver_rows}}, {{scored_rows}}
SELECT transaction_id, user_id, amount, timestamp_parsed, is_fraud, fraud_score, risk_level, requires_review,
       is_high_velocity, tx_count_30min
FROM scored
WHERE user_id IS NOT NULL AND timestamp_parsed IS NOT NULL
