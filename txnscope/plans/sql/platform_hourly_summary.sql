WITH {{silver_rows}},
w AS (
  SELECT *, time_bucket(INTERVAL 1 HOUR, timestamp_parsed) AS window_start
  FROM silver WHERE timestamp_parsed IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS total_transactions, sum(amount) AS total_volume, avg(amount) AS avg_transaction_value,
       count(DISTINCT user_id) AS total_users, count(DISTINCT merchant) AS total_merchants,
       count(DISTINCT device_id) AS total_devices, count(DISTINCT country) AS countries_active,
       count(*) FILTER (WHERE is_fraud) AS fraud_transactions,
       count(*) FILTER (WHERE is_high_value) AS high_value_transactions,
       count(*) FILTER (WHERE payment_method = 'credit_card') AS credit_card_tx,
       count(*) FILTER (WHERE payment_method = 'debit_card') AS debit_card_tx,
       count(*) FILTER (WHERE payment_method = 'crypto') AS crypto_tx,
       count(*) FILTER (WHERE payment_method = 'bank_transfer') AS bank_transfer_tx,
       (count(*) FILTER (WHERE is_fraud)) / count(*) * 100 AS platform_fraud_rate,
       (count(*) FILTER (WHERE is_high_value)) / count(*) * 100 AS high_value_rate,
       (count(*) FILTER (WHERE payment_method = 'credit_card')) / count(*) * 100 AS credit_card_percentage,
       CAST(count(*) AS DOUBLE) / nullif(count(DISTINCT user_id), 0) AS avg_transactions_per_user,
       CAST(now() AS TIMESTAMP) AS aggregation_timestamp
FROM w
GROUP BY window_start
