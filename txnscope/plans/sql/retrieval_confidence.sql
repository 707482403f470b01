WITH scored AS (
  SELECT r.request_id, p.passage_id,
         list_inner_product(CAST(r.query_vec AS DOUBLE[]), CAST(p.embedding AS DOUBLE[])) AS score
  FROM explain_requests r, kb_passages p
  WHERE r.query_vec IS NOT NULL AND p.embedding IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, passage_id) AS rank FROM scored
)
SELECT request_id, least(avg(score) / 10.0, 1.0) AS confidence FROM ranked WHERE rank <= 3 GROUP BY request_id
