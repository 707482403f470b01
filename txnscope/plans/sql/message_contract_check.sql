WITH {{decoded_messages}}
SELECT topic, "partition", "offset", raw_text,
       len(reasons) = 0 AS is_valid, reasons
FROM (
  SELECT *, list_filter([
      CASE WHEN NOT is_object THEN 'not_json' END,
      CASE WHEN is_object AND f_transaction_id IS NULL THEN 'missing_transaction_id' END,
      CASE WHEN is_object AND f_user_id IS NULL THEN 'missing_user_id' END,
      CASE WHEN is_object AND f_amount IS NULL THEN 'missing_amount' END,
      CASE WHEN is_object AND f_timestamp IS NULL THEN 'missing_timestamp' END,
      CASE WHEN is_object AND f_is_fraud IS NULL THEN 'missing_is_fraud' END,
      CASE WHEN is_object AND f_timestamp IS NOT NULL AND f_time IS NULL THEN 'bad_timestamp' END,
      CASE WHEN is_object AND f_amount <= 0 THEN 'non_positive_amount' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM judged
) r
