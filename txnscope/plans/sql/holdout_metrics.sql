-- Confusion counts, rates and tie-aware ROC AUC per model over the hold-out
-- predictions.  Included by the evaluation statements.
counts AS (
  SELECT model_name, count(*) AS n,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
  FROM holdout_scores GROUP BY model_name
),
by_value AS (
  SELECT model_name, probability,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM holdout_scores GROUP BY model_name, probability
),
below AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name ORDER BY probability
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM by_value
),
auc AS (
  SELECT model_name,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
  FROM below GROUP BY model_name
),
rates AS (
  SELECT c.*, CAST(tp + tn AS DOUBLE) / n AS accuracy,
         CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) ELSE 0.0 END AS precision,
         CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) ELSE 0.0 END AS recall
  FROM counts c
),
metrics AS (
  SELECT r.*, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END
         AS f1_score, a.roc_auc
  FROM rates r JOIN auc a USING (model_name)
)
