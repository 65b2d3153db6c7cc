-- Share of complete delivery rows the fixed rule predicts right.
WITH complete AS (SELECT * FROM deliveries WHERE age IS NOT NULL AND delivery_number IS NOT NULL AND delivery_time IS NOT NULL AND blood_pressure IS NOT NULL AND heart_problem IS NOT NULL AND caesarean IS NOT NULL),
scored AS (SELECT record_id, ((age - 28) + 10 * heart_problem + 8 * (blood_pressure - 1) + 5 * (delivery_number - 1) - 3) AS m10, CASE WHEN ((age - 28) + 10 * heart_problem + 8 * (blood_pressure - 1) + 5 * (delivery_number - 1) - 3) > 0 THEN 1 ELSE 0 END AS prediction, caesarean AS label FROM complete)
SELECT count(*) AS n, count(*) FILTER (WHERE prediction = label) AS n_correct,
       CAST(count(*) FILTER (WHERE prediction = label) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS accuracy
FROM scored
