-- Accuracy and error of the fixed delivery rule on the keyed test part.
WITH complete AS (SELECT * FROM deliveries WHERE age IS NOT NULL AND delivery_number IS NOT NULL AND delivery_time IS NOT NULL AND blood_pressure IS NOT NULL AND heart_problem IS NOT NULL AND caesarean IS NOT NULL),
scored AS (SELECT record_id, ((age - 28) + 10 * heart_problem + 8 * (blood_pressure - 1) + 5 * (delivery_number - 1) - 3) AS m10, CASE WHEN ((age - 28) + 10 * heart_problem + 8 * (blood_pressure - 1) + 5 * (delivery_number - 1) - 3) > 0 THEN 1 ELSE 0 END AS prediction, caesarean AS label FROM complete),
test AS (SELECT * FROM scored WHERE CAST(CAST(('0x' || substr(md5('12345:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT) AS DOUBLE) / 4294967296.0 >= 0.7),
acc AS (SELECT count(*) AS n_test, CAST(count(*) FILTER (WHERE prediction = label) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS accuracy FROM test)
SELECT n_test, accuracy, 1.0 - accuracy AS test_error FROM acc
