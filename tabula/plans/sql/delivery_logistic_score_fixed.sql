-- Margin, probability and class of the fixed logistic rule; the margin is exact in hundredths.
WITH complete AS (SELECT * FROM deliveries WHERE age IS NOT NULL AND delivery_number IS NOT NULL AND delivery_time IS NOT NULL AND blood_pressure IS NOT NULL AND heart_problem IS NOT NULL AND caesarean IS NOT NULL),
m AS (SELECT record_id, recorded_at, caesarean,
             CAST(-250 + 8 * age + 30 * delivery_number + 50 * delivery_time + 70 * blood_pressure + 120 * heart_problem AS DOUBLE) / 100.0 AS margin
      FROM complete),
p AS (SELECT *, 1.0 / (1.0 + exp(-margin)) AS probability FROM m)
SELECT record_id, recorded_at, margin, probability, CASE WHEN probability > 0.5 THEN 1 ELSE 0 END AS prediction, caesarean AS label FROM p
