-- Landed messages with the JSON value decoded field by field: a field of the
-- wrong JSON type is null; a value that is not one JSON object has no fields.
texts AS (
  SELECT m.*, decode(m.value) AS raw_text,
         CASE WHEN json_valid(decode(m.value)) THEN decode(m.value) END AS valid_text
  FROM payment_messages m
),
decoded AS (
  SELECT t.*, coalesce(json_type(valid_text) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(valid_text) = 'OBJECT' THEN valid_text END AS obj
  FROM texts t
),
fields AS (
  SELECT d.*,
    CASE WHEN is_object AND json_type(obj, '$.transaction_id') = 'VARCHAR'
         THEN json_extract_string(obj, '$.transaction_id') END AS f_transaction_id,
    CASE WHEN is_object AND json_type(obj, '$.user_id') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(obj, '$.user_id') AS INTEGER) END AS f_user_id,
    CASE WHEN is_object AND json_type(obj, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN CAST(json_extract_string(obj, '$.amount') AS DOUBLE) END AS f_amount,
    CASE WHEN is_object AND json_type(obj, '$.timestamp') = 'VARCHAR'
         THEN json_extract_string(obj, '$.timestamp') END AS f_timestamp,
    CASE WHEN is_object AND json_type(obj, '$.is_fraud') = 'BOOLEAN'
         THEN CAST(json_extract_string(obj, '$.is_fraud') AS BOOLEAN) END AS f_is_fraud
  FROM decoded d
),
judged AS (
  SELECT f.*,
    CASE WHEN regexp_full_match(f_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
         THEN try_cast(replace(regexp_replace(f_timestamp, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS f_time
  FROM fields f
)
