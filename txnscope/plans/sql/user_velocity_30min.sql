WITH {{silver_rows}}, {{scored_rows}}
SELECT transaction_id, user_id, timestamp_parsed, tx_count_30min, is_high_velocity
FROM with_velocity WHERE user_id IS NOT NULL AND timestamp_parsed IS NOT NULL
