-- The five delivery features of each complete row as (position, value) pairs.
WITH complete AS (SELECT * FROM deliveries WHERE age IS NOT NULL AND delivery_number IS NOT NULL AND delivery_time IS NOT NULL AND blood_pressure IS NOT NULL AND heart_problem IS NOT NULL AND caesarean IS NOT NULL)
SELECT record_id, recorded_at, 0 AS position, CAST(age AS DOUBLE) AS value FROM complete
UNION ALL SELECT record_id, recorded_at, 1, CAST(delivery_number AS DOUBLE) FROM complete
UNION ALL SELECT record_id, recorded_at, 2, CAST(delivery_time AS DOUBLE) FROM complete
UNION ALL SELECT record_id, recorded_at, 3, CAST(blood_pressure AS DOUBLE) FROM complete
UNION ALL SELECT record_id, recorded_at, 4, CAST(heart_problem AS DOUBLE) FROM complete
