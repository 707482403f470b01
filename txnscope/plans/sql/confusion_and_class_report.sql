WITH {{holdout_metrics}},
per_class AS (
  SELECT model_name, '0' AS class_name,
         CASE WHEN tn + fn > 0 THEN CAST(tn AS DOUBLE) / (tn + fn) ELSE 0.0 END AS p,
         CASE WHEN tn + fp > 0 THEN CAST(tn AS DOUBLE) / (tn + fp) ELSE 0.0 END AS r,
         tn + fp AS support, n
  FROM metrics
  UNION ALL
  SELECT model_name, '1', precision, recall, tp + fn, n FROM metrics
),
scored AS (
  SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f FROM per_class
)
SELECT model_name, class_name, p AS precision, r AS recall, f AS f1_score, CAST(support AS BIGINT) AS support
FROM scored
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), CAST(any_value(n) AS BIGINT) FROM scored GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(p * support) / any_value(n), sum(r * support) / any_value(n),
       sum(f * support) / any_value(n), CAST(any_value(n) AS BIGINT)
FROM scored GROUP BY model_name
