-- The ten press runs with the smallest run_id.
SELECT * FROM press_runs ORDER BY run_id LIMIT 10
