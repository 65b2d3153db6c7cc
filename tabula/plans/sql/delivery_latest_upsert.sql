-- The newest row of each delivery record by recorded_at (rows tied on both are copies).
SELECT record_id, clinic_id, recorded_at, age, delivery_number, delivery_time, blood_pressure, heart_problem, caesarean
FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY recorded_at DESC) AS rn FROM deliveries)
WHERE rn = 1
