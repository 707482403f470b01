WITH {{silver_rows}}, {{scored_rows}}
SELECT transaction_id, user_id, amount, merchant, country, timestamp_parsed, fraud_score, risk_level,
       tx_count_30min
FROM scored WHERE risk_level IN ('CRITICAL', 'HIGH')
