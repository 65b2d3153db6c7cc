WITH versions AS (
  SELECT DISTINCT record_id, recorded_at, clinic_id, caesarean,
         lead(recorded_at) OVER (PARTITION BY record_id ORDER BY recorded_at) AS replaced_at
  FROM (SELECT DISTINCT record_id, recorded_at, clinic_id, caesarean FROM deliveries)
),
messages AS (SELECT DISTINCT intake_id, clinic_id, event_at FROM delivery_intake),
known AS (
  SELECT m.intake_id, m.clinic_id, m.event_at,
         count(v.record_id) AS n_records,
         count(v.caesarean) AS n_labelled,
         count(CASE WHEN v.caesarean = 1 THEN 1 END) AS n_positive
  FROM messages m
  LEFT JOIN versions v
    ON v.clinic_id = m.clinic_id AND v.recorded_at < m.event_at AND (v.replaced_at IS NULL OR v.replaced_at >= m.event_at)
  GROUP BY m.intake_id, m.clinic_id, m.event_at
)
SELECT *, CASE WHEN n_labelled > 0 THEN n_positive / n_labelled::DOUBLE END AS positive_rate
FROM known
