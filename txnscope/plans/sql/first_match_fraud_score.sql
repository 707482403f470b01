WITH {{silver_rows}}
SELECT transaction_id, amount, payment_method, is_fraud,
       CASE WHEN is_fraud THEN 1.0 WHEN amount > 1000 THEN 0.7 WHEN payment_method = 'crypto' THEN 0.5
            ELSE 0.1 END AS fraud_score
FROM silver
