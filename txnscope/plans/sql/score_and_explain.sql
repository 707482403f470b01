WITH scored AS (
  SELECT r.request_id, p.passage_id, p.text,
         list_inner_product(CAST(r.query_vec AS DOUBLE[]), CAST(p.embedding AS DOUBLE[])) AS score
  FROM explain_requests r, kb_passages p
  WHERE r.query_vec IS NOT NULL AND p.embedding IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, passage_id) AS rank FROM scored
),
top AS (
  SELECT request_id, list(text ORDER BY rank) AS sources, least(avg(score) / 10.0, 1.0) AS confidence
  FROM ranked WHERE rank <= 3 GROUP BY request_id
),
heuristic AS (
  SELECT r.*,
         round(greatest(0.0, least(1.0, least(amount / 1000.0, 0.8)
               + CASE WHEN coalesce(contains(upper(merchant), 'SUSPICIOUS'), false) THEN 0.3 ELSE 0.0 END)), 3) AS p
  FROM explain_requests r
)
SELECT h.request_id, h.p AS fraud_probability,
       CASE WHEN h.p > 0.7 THEN 'HIGH' WHEN h.p > 0.3 THEN 'MODERATE' ELSE 'LOW' END AS risk_level,
       CASE WHEN h.p > 0.7 THEN 'HIGH FRAUD RISK: This transaction shows multiple risk factors. '
            WHEN h.p > 0.3 THEN 'MODERATE FRAUD RISK: Some suspicious patterns detected. '
            ELSE 'LOW FRAUD RISK: Transaction appears normal. ' END
       || 'Amount of $' || CAST(h.amount AS VARCHAR) || ' from merchant ''' || h.merchant || ''' has '
       || printf('%.1f%%', h.p * 100) || ' fraud probability.' AS explanation,
       t.sources, t.confidence
FROM heuristic h JOIN top t ON h.request_id = t.request_id
