WITH {{split_rows}},
stats AS (
  SELECT avg(amount) AS m1, stddev_pop(amount) AS s1, avg(transaction_hour) AS m2, stddev_pop(transaction_hour) AS s2,
         avg(is_weekend) AS m3, stddev_pop(is_weekend) AS s3, avg(is_high_value) AS m4, stddev_pop(is_high_value) AS s4,
         avg(fraud_score) AS m5, stddev_pop(fraud_score) AS s5, avg(payment_method_code) AS m6,
         stddev_pop(payment_method_code) AS s6, avg(user_tx_count) AS m7, stddev_pop(user_tx_count) AS s7,
         avg(device_age_days) AS m8, stddev_pop(device_age_days) AS s8
  FROM split WHERE split = 'train'
)
SELECT row_id, split,
       (amount - m1) / CASE WHEN s1 > 0 THEN s1 ELSE 1 END AS z_amount,
       (transaction_hour - m2) / CASE WHEN s2 > 0 THEN s2 ELSE 1 END AS z_transaction_hour,
       (is_weekend - m3) / CASE WHEN s3 > 0 THEN s3 ELSE 1 END AS z_is_weekend,
       (is_high_value - m4) / CASE WHEN s4 > 0 THEN s4 ELSE 1 END AS z_is_high_value,
       (fraud_score - m5) / CASE WHEN s5 > 0 THEN s5 ELSE 1 END AS z_fraud_score,
       (payment_method_code - m6) / CASE WHEN s6 > 0 THEN s6 ELSE 1 END AS z_payment_method_code,
       (user_tx_count - m7) / CASE WHEN s7 > 0 THEN s7 ELSE 1 END AS z_user_tx_count,
       (device_age_days - m8) / CASE WHEN s8 > 0 THEN s8 ELSE 1 END AS z_device_age_days
FROM split, stats
