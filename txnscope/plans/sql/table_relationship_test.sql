WITH pairs AS (
  SELECT 'holdout_scores.row_id -> feature_rows.row_id' AS check_name, c.row_id AS k,
         c.row_id IN (SELECT row_id FROM feature_rows WHERE row_id IS NOT NULL) AS found
  FROM holdout_scores c WHERE c.row_id IS NOT NULL
  UNION ALL
  SELECT 'score_requests.user_id -> txn_records.user_id', c.user_id,
         c.user_id IN (SELECT user_id FROM txn_records WHERE user_id IS NOT NULL)
  FROM score_requests c WHERE c.user_id IS NOT NULL
)
SELECT check_name,
       CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE NOT found) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT k) FILTER (WHERE NOT found) AS BIGINT) AS orphan_keys,
       count(*) FILTER (WHERE NOT found) = 0 AS passed
FROM pairs
GROUP BY check_name
