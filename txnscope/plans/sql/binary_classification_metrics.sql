WITH {{holdout_metrics}}
SELECT model_name, CAST(n AS BIGINT) AS "rows", tp, fp, fn, tn, accuracy, precision, recall, f1_score, roc_auc
FROM metrics
