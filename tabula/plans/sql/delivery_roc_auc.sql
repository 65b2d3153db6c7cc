-- Exact ROC AUC of the fixed delivery margin by the rank formula, ties counting one half.
WITH complete AS (SELECT * FROM deliveries WHERE age IS NOT NULL AND delivery_number IS NOT NULL AND delivery_time IS NOT NULL AND blood_pressure IS NOT NULL AND heart_problem IS NOT NULL AND caesarean IS NOT NULL),
scored AS (SELECT record_id, ((age - 28) + 10 * heart_problem + 8 * (blood_pressure - 1) + 5 * (delivery_number - 1) - 3) AS m10, CASE WHEN ((age - 28) + 10 * heart_problem + 8 * (blood_pressure - 1) + 5 * (delivery_number - 1) - 3) > 0 THEN 1 ELSE 0 END AS prediction, caesarean AS label FROM complete),
counts AS (SELECT m10 AS score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
           FROM scored GROUP BY m10),
cum AS (SELECT score, pos, neg,
               coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
        FROM counts)
SELECT CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CAST(sum(pos * (2 * below + neg)) AS DOUBLE) / (2.0 * CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) AS roc_auc
FROM cum
