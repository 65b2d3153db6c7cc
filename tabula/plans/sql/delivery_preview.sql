-- The first ten delivery rows by key, time, then the other columns, nulls first.
SELECT * FROM deliveries
ORDER BY record_id NULLS FIRST, recorded_at NULLS FIRST, clinic_id NULLS FIRST, age NULLS FIRST,
         delivery_number NULLS FIRST, delivery_time NULLS FIRST, blood_pressure NULLS FIRST,
         heart_problem NULLS FIRST, caesarean NULLS FIRST
LIMIT 10
