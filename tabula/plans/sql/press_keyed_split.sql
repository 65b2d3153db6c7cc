-- Every press run with its hash fraction and part of the 80/20 split, seed 1.
WITH hashed AS (SELECT run_id, CAST(CAST(('0x' || substr(md5('1:' || CAST(run_id AS VARCHAR)), 1, 8)) AS BIGINT) AS DOUBLE) / 4294967296.0 AS u FROM press_runs)
SELECT run_id, u, CASE WHEN u < 0.8 THEN 'train' ELSE 'test' END AS part FROM hashed
