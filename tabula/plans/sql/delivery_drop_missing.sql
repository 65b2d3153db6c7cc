-- Delivery rows with no null in any of the nine columns.
SELECT * FROM deliveries
WHERE record_id IS NOT NULL AND clinic_id IS NOT NULL AND recorded_at IS NOT NULL AND age IS NOT NULL AND delivery_number IS NOT NULL AND delivery_time IS NOT NULL AND blood_pressure IS NOT NULL AND heart_problem IS NOT NULL AND caesarean IS NOT NULL
