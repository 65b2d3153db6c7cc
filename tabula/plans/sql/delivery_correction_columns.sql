-- Per clinic and measured column: comparisons of consecutive record versions and how many changed the column.
WITH versions AS (
  SELECT DISTINCT record_id, recorded_at, clinic_id, age, delivery_number, delivery_time, blood_pressure, heart_problem, caesarean
  FROM deliveries
), cells AS (
  SELECT record_id, recorded_at, clinic_id, unnest(['age', 'delivery_number', 'delivery_time', 'blood_pressure', 'heart_problem', 'caesarean']) AS "column",
         unnest([age, delivery_number, delivery_time, blood_pressure, heart_problem, caesarean]) AS value
  FROM versions
), compared AS (
  SELECT clinic_id, "column", value, lag(value) OVER w AS before, row_number() OVER w AS version
  FROM cells WINDOW w AS (PARTITION BY record_id, "column" ORDER BY recorded_at)
)
SELECT clinic_id, "column", count(*) AS n_comparisons,
       count(*) FILTER (value IS DISTINCT FROM before) AS n_changed,
       count(*) FILTER (value IS DISTINCT FROM before) / count(*) AS change_rate
FROM compared WHERE version > 1
GROUP BY clinic_id, "column"
