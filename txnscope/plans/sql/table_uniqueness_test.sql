WITH per_key AS (
  SELECT 'txn_records.transaction_id' AS check_name, transaction_id IS NULL AS has_null, count(*) AS n
  FROM txn_records GROUP BY transaction_id
  UNION ALL
  SELECT 'payment_messages (topic, partition, offset)', topic IS NULL OR "partition" IS NULL OR "offset" IS NULL, count(*)
  FROM payment_messages GROUP BY topic, "partition", "offset"
  UNION ALL
  SELECT 'feature_rows.row_id', row_id IS NULL, count(*) FROM feature_rows GROUP BY row_id
  UNION ALL
  SELECT 'score_requests.request_id', request_id IS NULL, count(*) FROM score_requests GROUP BY request_id
  UNION ALL
  SELECT 'kb_passages.passage_id', passage_id IS NULL, count(*) FROM kb_passages GROUP BY passage_id
)
SELECT check_name,
       CAST(sum(n) AS BIGINT) AS "rows",
       CAST(coalesce(sum(n) FILTER (WHERE has_null), 0) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE NOT has_null AND n > 1) AS BIGINT) AS duplicate_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT has_null), 0) AS BIGINT) AS extra_rows,
       coalesce(sum(n) FILTER (WHERE has_null), 0) = 0
         AND count(*) FILTER (WHERE NOT has_null AND n > 1) = 0 AS passed
FROM per_key
GROUP BY check_name
