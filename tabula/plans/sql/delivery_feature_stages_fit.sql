-- Test-row feature vectors: age, then one slot per training value of each coded column.
WITH complete AS (SELECT * FROM deliveries WHERE age IS NOT NULL AND delivery_number IS NOT NULL AND delivery_time IS NOT NULL AND blood_pressure IS NOT NULL AND heart_problem IS NOT NULL AND caesarean IS NOT NULL),
parted AS (SELECT *, CAST(CAST(('0x' || substr(md5('12345:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT) AS DOUBLE) / 4294967296.0 AS u FROM complete),
train AS (SELECT * FROM parted WHERE u < 0.7),
test AS (SELECT * FROM parted WHERE u >= 0.7),
train_long AS (
  SELECT 1 AS ord, 'delivery_number' AS feature, CAST(delivery_number AS VARCHAR) AS value FROM train
  UNION ALL SELECT 2, 'delivery_time', CAST(delivery_time AS VARCHAR) FROM train
  UNION ALL SELECT 3, 'blood_pressure', CAST(blood_pressure AS VARCHAR) FROM train
  UNION ALL SELECT 4, 'heart_problem', CAST(heart_problem AS VARCHAR) FROM train),
counts AS (SELECT ord, feature, value, count(*) AS n FROM train_long GROUP BY ord, feature, value),
vocab AS (SELECT ord, feature, value,
                 row_number() OVER (PARTITION BY feature ORDER BY n DESC, value ASC) - 1 AS idx,
                 count(*) OVER (PARTITION BY feature) AS k
          FROM counts),
widths AS (SELECT DISTINCT ord, feature, k FROM vocab),
offsets AS (SELECT feature, 1 + coalesce(sum(k) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM widths),
slots AS (SELECT v.feature, v.value, CAST(o.off + v.idx AS INTEGER) AS position FROM vocab v JOIN offsets o ON v.feature = o.feature),
test_long AS (
  SELECT record_id, recorded_at, 'delivery_number' AS feature, CAST(delivery_number AS VARCHAR) AS value FROM test
  UNION ALL SELECT record_id, recorded_at, 'delivery_time', CAST(delivery_time AS VARCHAR) FROM test
  UNION ALL SELECT record_id, recorded_at, 'blood_pressure', CAST(blood_pressure AS VARCHAR) FROM test
  UNION ALL SELECT record_id, recorded_at, 'heart_problem', CAST(heart_problem AS VARCHAR) FROM test)
SELECT record_id, recorded_at, 0 AS position, CAST(age AS DOUBLE) AS value FROM test
UNION ALL
SELECT t.record_id, t.recorded_at, s.position, CASE WHEN t.value = s.value THEN 1.0 ELSE 0.0 END
FROM test_long t JOIN slots s ON t.feature = s.feature
