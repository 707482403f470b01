WITH {{silver_rows}}, {{scored_rows}}
SELECT amount, transaction_hour, CAST(is_weekend AS INTEGER) AS is_weekend, fraud_score,
       CAST(is_fraud AS INTEGER) AS is_fraud
FROM scored
WHERE is_fraud IS NOT NULL AND transaction_hour IS NOT NULL
