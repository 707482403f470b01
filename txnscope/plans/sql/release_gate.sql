WITH {{holdout_metrics}}
SELECT model_name, precision, recall, f1_score,
       precision >= 0.80 AND recall >= 0.70 AND f1_score >= 0.75 AS passed
FROM metrics
