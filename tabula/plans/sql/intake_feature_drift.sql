-- Per event month and feature: messages, missing and never-seen values, and the stability index against recorded deliveries.
WITH reference AS (
  SELECT age, delivery_number, delivery_time, blood_pressure, heart_problem FROM deliveries
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY recorded_at DESC) = 1
),
messages AS (
  SELECT CAST(date_trunc('month', event_at) AS DATE) AS event_month,
         age, delivery_number, delivery_time, blood_pressure, heart_problem
  FROM delivery_intake QUALIFY row_number() OVER (PARTITION BY intake_id) = 1
),
b AS (
  SELECT feature, value, count(*) AS n
  FROM reference UNPIVOT INCLUDE NULLS (value FOR feature IN (age, delivery_number, delivery_time, blood_pressure, heart_problem))
  GROUP BY ALL
),
a AS (
  SELECT event_month, feature, value, count(*) AS n
  FROM messages UNPIVOT INCLUDE NULLS (value FOR feature IN (age, delivery_number, delivery_time, blood_pressure, heart_problem))
  GROUP BY ALL
),
found AS (
  SELECT event_month, feature, value FROM a
  UNION
  SELECT m.event_month, b.feature, b.value FROM (SELECT DISTINCT event_month FROM a) m, b
),
counts AS (
  SELECT f.event_month, f.feature, f.value, coalesce(a.n, 0) AS a, coalesce(b.n, 0) AS b
  FROM found f
  LEFT JOIN a ON a.event_month = f.event_month AND a.feature = f.feature AND a.value IS NOT DISTINCT FROM f.value
  LEFT JOIN b ON b.feature = f.feature AND b.value IS NOT DISTINCT FROM f.value
),
shares AS (
  SELECT *, (a + 0.5::DOUBLE) / sum(a + 0.5::DOUBLE) OVER w AS q, (b + 0.5::DOUBLE) / sum(b + 0.5::DOUBLE) OVER w AS p
  FROM counts WINDOW w AS (PARTITION BY event_month, feature)
)
SELECT event_month, feature, CAST(sum(a) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(a) FILTER (value IS NULL), 0) AS BIGINT) AS n_missing,
       CAST(coalesce(sum(a) FILTER (value IS NOT NULL AND b = 0), 0) AS BIGINT) AS n_unseen,
       sum((q - p) * ln(q / p)) AS psi
FROM shares GROUP BY event_month, feature
