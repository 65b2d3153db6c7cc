-- One row per distinct record with its hash fraction and part of the 70/30 split, seed 12345.
WITH records AS (SELECT DISTINCT record_id FROM deliveries),
hashed AS (SELECT record_id, CAST(CAST(('0x' || substr(md5('12345:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT) AS DOUBLE) / 4294967296.0 AS u FROM records)
SELECT record_id, u, CASE WHEN u < 0.7 THEN 'train' ELSE 'test' END AS part FROM hashed
