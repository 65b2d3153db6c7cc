-- The press-run table's columns in order with Spark type names; loaded tables are nullable.
SELECT CAST(ordinal_position - 1 AS INTEGER) AS position,
       column_name AS name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
       true AS nullable
FROM information_schema.columns
WHERE table_name = 'press_runs'
