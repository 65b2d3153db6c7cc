-- Delivery features with the target renamed label; every row kept.
SELECT record_id, age, delivery_number, delivery_time, blood_pressure, heart_problem, caesarean AS label
FROM deliveries
