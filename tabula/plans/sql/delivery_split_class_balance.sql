-- Label counts and shares within each part of the keyed delivery split.
WITH complete AS (SELECT * FROM deliveries WHERE age IS NOT NULL AND delivery_number IS NOT NULL AND delivery_time IS NOT NULL AND blood_pressure IS NOT NULL AND heart_problem IS NOT NULL AND caesarean IS NOT NULL),
parted AS (SELECT caesarean, CASE WHEN CAST(CAST(('0x' || substr(md5('12345:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT) AS DOUBLE) / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS part FROM complete),
counted AS (SELECT part, caesarean, count(*) AS n FROM parted GROUP BY part, caesarean)
SELECT part, caesarean, n, CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY part) AS DOUBLE) AS share FROM counted
