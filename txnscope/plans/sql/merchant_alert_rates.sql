WITH {{silver_rows}}, {{scored_rows}}
SELECT CAST(timestamp_parsed AS DATE) AS transaction_date, merchant,
       count(*) AS scored_payments,
       count(*) FILTER (WHERE risk_level IN ('CRITICAL', 'HIGH')) AS alerts,
       count(*) FILTER (WHERE risk_level = 'CRITICAL') AS critical_alerts,
       avg(fraud_score) AS avg_fraud_score,
       (count(*) FILTER (WHERE risk_level IN ('CRITICAL', 'HIGH'))) / count(*) AS alert_rate
FROM scored
GROUP BY 1, 2
