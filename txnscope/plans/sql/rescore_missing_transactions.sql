WITH {{silver_rows}}, {{scored_rows}}
SELECT transaction_id, user_id, timestamp_parsed, fraud_score, risk_level, tx_count_30min
FROM scored
WHERE user_id IS NOT NULL AND timestamp_parsed IS NOT NULL
  AND NOT (loaded_at <= timestamp_parsed + INTERVAL 2 HOUR)
