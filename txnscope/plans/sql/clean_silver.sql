WITH {{silver_rows}}
SELECT transaction_id, user_id, amount, amount_category, is_high_value, merchant, payment_method,
       location, city, country, device_id, is_fraud, timestamp_parsed, transaction_date,
       transaction_hour, transaction_day_of_week, is_weekend,
       CAST(now() AS TIMESTAMP) AS processing_time, CAST(now() AS DATE) AS processing_date
FROM silver
