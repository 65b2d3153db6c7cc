-- The five delivery features of each complete row divided by the sum of their absolute values.
WITH complete AS (SELECT * FROM deliveries WHERE age IS NOT NULL AND delivery_number IS NOT NULL AND delivery_time IS NOT NULL AND blood_pressure IS NOT NULL AND heart_problem IS NOT NULL AND caesarean IS NOT NULL),
normed AS (SELECT *, CAST(abs(age) + abs(delivery_number) + abs(delivery_time) + abs(blood_pressure) + abs(heart_problem) AS DOUBLE) AS s
           FROM complete),
long AS (
  SELECT record_id, recorded_at, 0 AS position, CAST(age AS DOUBLE) AS x, s FROM normed
  UNION ALL SELECT record_id, recorded_at, 1, CAST(delivery_number AS DOUBLE), s FROM normed
  UNION ALL SELECT record_id, recorded_at, 2, CAST(delivery_time AS DOUBLE), s FROM normed
  UNION ALL SELECT record_id, recorded_at, 3, CAST(blood_pressure AS DOUBLE), s FROM normed
  UNION ALL SELECT record_id, recorded_at, 4, CAST(heart_problem AS DOUBLE), s FROM normed)
SELECT record_id, recorded_at, position, CASE WHEN s = 0 THEN x ELSE x / s END AS value FROM long
