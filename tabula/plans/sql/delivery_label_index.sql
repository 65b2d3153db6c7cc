-- Frequency numbering of the delivery label over complete rows, ties by text.
WITH complete AS (SELECT * FROM deliveries WHERE age IS NOT NULL AND delivery_number IS NOT NULL AND delivery_time IS NOT NULL AND blood_pressure IS NOT NULL AND heart_problem IS NOT NULL AND caesarean IS NOT NULL),
counts AS (SELECT CAST(caesarean AS VARCHAR) AS value, count(*) AS n FROM complete GROUP BY 1)
SELECT value, n, CAST(row_number() OVER (ORDER BY n DESC, value ASC) - 1 AS INTEGER) AS label_index FROM counts
