-- Forward pass of a 5-4-3-2 perceptron with weights w_i = ((i mod 7) - 3) / 10 over L1-normalised features.
-- Layer weights are column-major out x in matrices followed by biases; hidden sigmoid, softmax output.
WITH complete AS (SELECT * FROM deliveries WHERE age IS NOT NULL AND delivery_number IS NOT NULL AND delivery_time IS NOT NULL AND blood_pressure IS NOT NULL AND heart_problem IS NOT NULL AND caesarean IS NOT NULL),
s AS (SELECT *, CAST(abs(age) + abs(delivery_number) + abs(delivery_time) + abs(blood_pressure) + abs(heart_problem) AS DOUBLE) AS l1 FROM complete),
h0 AS (SELECT record_id, recorded_at,
  CASE WHEN l1 = 0 THEN CAST(age AS DOUBLE) ELSE CAST(age AS DOUBLE) / l1 END AS h0_0,
  CASE WHEN l1 = 0 THEN CAST(delivery_number AS DOUBLE) ELSE CAST(delivery_number AS DOUBLE) / l1 END AS h0_1,
  CASE WHEN l1 = 0 THEN CAST(delivery_time AS DOUBLE) ELSE CAST(delivery_time AS DOUBLE) / l1 END AS h0_2,
  CASE WHEN l1 = 0 THEN CAST(blood_pressure AS DOUBLE) ELSE CAST(blood_pressure AS DOUBLE) / l1 END AS h0_3,
  CASE WHEN l1 = 0 THEN CAST(heart_problem AS DOUBLE) ELSE CAST(heart_problem AS DOUBLE) / l1 END AS h0_4
  FROM s),
h1 AS (SELECT record_id, recorded_at,
  1.0 / (1.0 + exp(-(((((0.3 + -0.3 * h0_0) + 0.1 * h0_1) + -0.2 * h0_2) + 0.2 * h0_3) + -0.1 * h0_4))) AS h1_0,
  1.0 / (1.0 + exp(-(((((-0.3 + -0.2 * h0_0) + 0.2 * h0_1) + -0.1 * h0_2) + 0.3 * h0_3) + 0.0 * h0_4))) AS h1_1,
  1.0 / (1.0 + exp(-(((((-0.2 + -0.1 * h0_0) + 0.3 * h0_1) + 0.0 * h0_2) + -0.3 * h0_3) + 0.1 * h0_4))) AS h1_2,
  1.0 / (1.0 + exp(-(((((-0.1 + 0.0 * h0_0) + -0.3 * h0_1) + 0.1 * h0_2) + -0.2 * h0_3) + 0.2 * h0_4))) AS h1_3
  FROM h0),
h2 AS (SELECT record_id, recorded_at,
  1.0 / (1.0 + exp(-((((-0.2 + 0.0 * h1_0) + 0.3 * h1_1) + -0.1 * h1_2) + 0.2 * h1_3))) AS h2_0,
  1.0 / (1.0 + exp(-((((-0.1 + 0.1 * h1_0) + -0.3 * h1_1) + 0.0 * h1_2) + 0.3 * h1_3))) AS h2_1,
  1.0 / (1.0 + exp(-((((0.0 + 0.2 * h1_0) + -0.2 * h1_1) + 0.1 * h1_2) + -0.3 * h1_3))) AS h2_2
  FROM h1),
z AS (SELECT record_id, recorded_at,
  (((0.0 + 0.1 * h2_0) + 0.3 * h2_1) + -0.2 * h2_2) AS z_0,
  (((0.1 + 0.2 * h2_0) + -0.3 * h2_1) + -0.1 * h2_2) AS z_1
  FROM h2),
e AS (SELECT record_id, recorded_at, exp(z_0 - greatest(z_0, z_1)) AS e_0, exp(z_1 - greatest(z_0, z_1)) AS e_1 FROM z),
p AS (SELECT record_id, recorded_at, e_0 / (0.0 + e_0 + e_1) AS p0, e_1 / (0.0 + e_0 + e_1) AS p1 FROM e)
SELECT record_id, recorded_at, p0, p1, CASE WHEN p1 > p0 THEN 1 ELSE 0 END AS prediction FROM p
