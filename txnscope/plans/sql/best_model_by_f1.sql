WITH {{holdout_metrics}}
SELECT model_name, f1_score,
       CAST(row_number() OVER (ORDER BY f1_score DESC,
            coalesce(list_position(['logistic_regression', 'random_forest', 'gradient_boosting'], model_name), 4),
            model_name) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY f1_score DESC,
            coalesce(list_position(['logistic_regression', 'random_forest', 'gradient_boosting'], model_name), 4),
            model_name) = 1 AS is_best
FROM metrics
