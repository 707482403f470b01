WITH {{silver_rows}}, {{scored_rows}},
history AS (
  SELECT *, rank() OVER (PARTITION BY user_id ORDER BY timestamp_parsed) - 1 AS earlier,
         min(timestamp_parsed) OVER (PARTITION BY device_id) AS first_use
  FROM scored WHERE timestamp_parsed IS NOT NULL
)
SELECT transaction_id, user_id, timestamp_parsed, amount, transaction_hour,
       CAST(is_weekend AS INTEGER) AS is_weekend, CAST(is_high_value AS INTEGER) AS is_high_value,
       CAST(fraud_score - CASE WHEN is_fraud THEN 50 ELSE 0 END AS DOUBLE) AS fraud_score,
       CASE payment_method WHEN 'credit_card' THEN 0 WHEN 'debit_card' THEN 1
            WHEN 'crypto' THEN 2 WHEN 'bank_transfer' THEN 3 END AS payment_method_code,
       CAST(earlier AS INTEGER) AS user_tx_count,
       CASE WHEN device_id IS NOT NULL
            THEN (epoch_us(timestamp_parsed) - epoch_us(first_use)) / 86400000000.0 END AS device_age_days,
       CAST(is_fraud AS INTEGER) AS is_fraud
FROM history WHERE user_id IS NOT NULL AND is_fraud IS NOT NULL
