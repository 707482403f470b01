WITH routed AS (
  SELECT *, CASE WHEN model_version = 'v2' THEN 'v2' ELSE 'v1' END AS version FROM score_requests
),
scored AS (
  SELECT *,
         CASE WHEN amount IS NOT NULL THEN
           greatest(0.0, least(1.0,
             (least(amount / 1000.0, 0.8)
              + CASE WHEN coalesce(contains(upper(merchant), 'SUSPICIOUS'), false) THEN 0.3 ELSE 0.0 END)
             * CASE WHEN version = 'v2' THEN 0.95 ELSE 1.0 END))
         END AS p
  FROM routed
)
SELECT request_id, CAST(request_id AS VARCHAR) AS transaction_id, round(p, 3) AS fraud_probability,
       coalesce(p > 0.5, false) AS is_fraud, version AS model_version
FROM scored
