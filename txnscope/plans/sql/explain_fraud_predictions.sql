WITH scored AS (
  SELECT r.request_id, p.passage_id, p.text,
         list_inner_product(CAST(r.query_vec AS DOUBLE[]), CAST(p.embedding AS DOUBLE[])) AS score
  FROM explain_requests r, kb_passages p
  WHERE r.query_vec IS NOT NULL AND p.embedding IS NOT NULL AND r.fraud_probability IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, passage_id) AS rank FROM scored
),
top AS (
  SELECT request_id, list(text ORDER BY rank) AS sources, least(avg(score) / 10.0, 1.0) AS confidence
  FROM ranked WHERE rank <= 3 GROUP BY request_id
)
SELECT r.request_id, r.transaction_id,
       CASE WHEN r.fraud_probability > 0.7 THEN 'HIGH FRAUD RISK: This transaction shows multiple risk factors. '
            WHEN r.fraud_probability > 0.3 THEN 'MODERATE FRAUD RISK: Some suspicious patterns detected. '
            ELSE 'LOW FRAUD RISK: Transaction appears normal. ' END
       || 'Amount of $' || CAST(r.amount AS VARCHAR) || ' from merchant ''' || r.merchant || ''' has '
       || printf('%.1f%%', r.fraud_probability * 100) || ' fraud probability.' AS explanation,
       t.sources, t.confidence
FROM explain_requests r JOIN top t ON r.request_id = t.request_id
