WITH {{silver_rows}}, {{scored_rows}}
SELECT transaction_id, user_id, amount, merchant, payment_method, location, country, device_id,
       timestamp_parsed, transaction_hour, is_weekend, is_fraud, fraud_score, risk_level, requires_review,
       is_high_velocity, tx_count_30min, CAST(now() AS TIMESTAMP) AS processing_time
FROM scored
