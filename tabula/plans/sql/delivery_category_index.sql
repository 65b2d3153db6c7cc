-- Frequency numbering of the four coded delivery columns over complete rows, ties by text.
WITH complete AS (SELECT * FROM deliveries WHERE age IS NOT NULL AND delivery_number IS NOT NULL AND delivery_time IS NOT NULL AND blood_pressure IS NOT NULL AND heart_problem IS NOT NULL AND caesarean IS NOT NULL),
long AS (SELECT record_id, recorded_at, 'delivery_number' AS feature, CAST(delivery_number AS VARCHAR) AS value FROM complete
  UNION ALL SELECT record_id, recorded_at, 'delivery_time', CAST(delivery_time AS VARCHAR) FROM complete
  UNION ALL SELECT record_id, recorded_at, 'blood_pressure', CAST(blood_pressure AS VARCHAR) FROM complete
  UNION ALL SELECT record_id, recorded_at, 'heart_problem', CAST(heart_problem AS VARCHAR) FROM complete),
counts AS (SELECT feature, value, count(*) AS n FROM long GROUP BY feature, value)
SELECT feature, value, n,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, value ASC) - 1 AS INTEGER) AS category_index
FROM counts
