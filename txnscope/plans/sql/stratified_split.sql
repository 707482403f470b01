WITH {{split_rows}}
SELECT row_id, is_fraud, split FROM split
