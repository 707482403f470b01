WITH routed AS (
  SELECT *, CASE WHEN model_version = 'v2' THEN 'v2' ELSE 'v1' END AS requested
  FROM score_requests WHERE amount IS NOT NULL
),
both_versions AS (
  SELECT r.*, v.version,
         greatest(0.0, least(1.0,
           (least(amount / 1000.0, 0.8)
            + CASE WHEN coalesce(contains(upper(merchant), 'SUSPICIOUS'), false) THEN 0.3 ELSE 0.0 END)
           * CASE WHEN v.version = 'v2' THEN 0.95 ELSE 1.0 END)) AS p
  FROM routed r, (SELECT unnest(['v1', 'v2']) AS version) v
)
SELECT request_id, version AS model_version, requested, round(p, 3) AS fraud_probability,
       coalesce(p > 0.5, false) AS is_fraud,
       (max(CASE WHEN p > 0.5 THEN 1 ELSE 0 END) OVER (PARTITION BY request_id)
        <> min(CASE WHEN p > 0.5 THEN 1 ELSE 0 END) OVER (PARTITION BY request_id)) AS disagrees
FROM both_versions
