-- Complete, de-duplicated feature rows ranked within their class by the
-- seeded hash of the row id.  Included by the split statements.
complete AS (
  SELECT DISTINCT ON (row_id) *
  FROM feature_rows
  WHERE row_id IS NOT NULL AND amount IS NOT NULL AND transaction_hour IS NOT NULL AND is_weekend IS NOT NULL
    AND is_high_value IS NOT NULL AND fraud_score IS NOT NULL AND payment_method_code IS NOT NULL
    AND user_tx_count IS NOT NULL AND device_age_days IS NOT NULL AND is_fraud IS NOT NULL
),
hashed AS (
  SELECT *, ('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 15))::BIGINT AS h FROM complete
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY is_fraud ORDER BY h, row_id) AS rk,
         count(*) OVER (PARTITION BY is_fraud) AS n
  FROM hashed
),
split AS (
  SELECT *, floor(n * 0.2 + 0.5) AS n_test,
         CASE WHEN rk <= floor(n * 0.2 + 0.5) THEN 'test' ELSE 'train' END AS split
  FROM ranked
)
