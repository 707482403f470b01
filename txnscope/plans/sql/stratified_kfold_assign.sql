WITH {{split_rows}}
SELECT row_id, is_fraud, CAST((rk - n_test - 1) % 5 AS INTEGER) AS fold FROM split WHERE split = 'train'
