-- Per delivery record: rows, distinct versions, first and last version time, and whether its label changed.
SELECT record_id,
       count(*) AS n_rows,
       count(DISTINCT recorded_at) AS n_versions,
       min(recorded_at) AS first_recorded_at,
       max(recorded_at) AS last_recorded_at,
       count(DISTINCT caesarean) > 1 AS label_changed
FROM deliveries
GROUP BY record_id
