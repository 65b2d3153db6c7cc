-- Indicator slot of each coded value, with the last category dropped (k - 1 slots).
WITH complete AS (SELECT * FROM deliveries WHERE age IS NOT NULL AND delivery_number IS NOT NULL AND delivery_time IS NOT NULL AND blood_pressure IS NOT NULL AND heart_problem IS NOT NULL AND caesarean IS NOT NULL),
long AS (SELECT record_id, recorded_at, 'delivery_number' AS feature, CAST(delivery_number AS VARCHAR) AS value FROM complete
  UNION ALL SELECT record_id, recorded_at, 'delivery_time', CAST(delivery_time AS VARCHAR) FROM complete
  UNION ALL SELECT record_id, recorded_at, 'blood_pressure', CAST(blood_pressure AS VARCHAR) FROM complete
  UNION ALL SELECT record_id, recorded_at, 'heart_problem', CAST(heart_problem AS VARCHAR) FROM complete),
counts AS (SELECT feature, value, count(*) AS n FROM long GROUP BY feature, value),
vocab AS (SELECT feature, value,
                 row_number() OVER (PARTITION BY feature ORDER BY n DESC, value ASC) - 1 AS idx,
                 count(*) OVER (PARTITION BY feature) AS k
          FROM counts)
SELECT l.record_id, l.recorded_at, l.feature, CAST(v.k - 1 AS INTEGER) AS width,
       CAST(CASE WHEN v.idx < v.k - 1 THEN v.idx END AS INTEGER) AS hot_slot
FROM long l JOIN vocab v ON l.feature = v.feature AND l.value = v.value
