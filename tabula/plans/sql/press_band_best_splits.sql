-- For each press feature, the condition (category = v, or measurement <= c) with the highest information gain on the band label.
WITH runs AS (SELECT * FROM press_runs WHERE lower(trim(band_type)) IN ('band', 'noband')),
features AS (SELECT unnest([
  'grain_screened', 'ink_color', 'proof_on_ctd_ink', 'blade_mfg', 'cylinder_division', 'paper_type', 'ink_type',
  'direct_steam', 'solvent_type', 'type_on_cylinder', 'press_type', 'press', 'unit_number', 'cylinder_size',
  'paper_mill_location', 'plating_tank', 'proof_cut', 'viscosity', 'caliper', 'ink_temperature', 'humidity',
  'roughness', 'blade_pressure', 'varnish_pct', 'press_speed', 'ink_pct', 'solvent_pct', 'esa_voltage',
  'esa_amperage', 'wax', 'hardener', 'roller_durometer', 'current_density', 'anode_space_ratio', 'chrome_content'
]) AS feature),
cells AS (
  SELECT feature, lower(trim(band_type)) = 'band' AS band, upper(trim(value)) AS text, feature IN (
    'grain_screened', 'ink_color', 'proof_on_ctd_ink', 'blade_mfg', 'cylinder_division', 'paper_type', 'ink_type',
    'direct_steam', 'solvent_type', 'type_on_cylinder', 'press_type', 'press', 'unit_number', 'cylinder_size',
    'paper_mill_location', 'plating_tank'
  ) AS is_category
  FROM runs UNPIVOT (value FOR feature IN (
    grain_screened, ink_color, proof_on_ctd_ink, blade_mfg, cylinder_division, paper_type, ink_type, direct_steam,
    solvent_type, type_on_cylinder, press_type, press, unit_number, cylinder_size, paper_mill_location, plating_tank,
    proof_cut, viscosity, caliper, ink_temperature, humidity, roughness, blade_pressure, varnish_pct, press_speed,
    ink_pct, solvent_pct, esa_voltage, esa_amperage, wax, hardener, roller_durometer, current_density,
    anode_space_ratio, chrome_content
  ))
),
parsed AS (
  SELECT feature, band, CASE WHEN is_category AND text NOT IN ('', '?') THEN text END AS category,
         CASE WHEN NOT is_category AND regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(text AS DOUBLE) END AS cut
  FROM cells
),
counts AS (
  SELECT feature, category, cut, count(*) AS n, count(*) FILTER (band) AS pos
  FROM parsed WHERE category IS NOT NULL OR cut IS NOT NULL GROUP BY ALL
),
inside AS (
  SELECT feature, category, cut,
         CASE WHEN cut IS NULL THEN n ELSE sum(n) OVER upto END AS n_in, CASE WHEN cut IS NULL THEN pos ELSE sum(pos) OVER upto END AS pos_in,
         sum(n) OVER every AS n_all, sum(pos) OVER every AS pos_all
  FROM counts
  WINDOW every AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY cut ROWS UNBOUNDED PRECEDING)
),
rates AS (
  SELECT *, pos_in / n_in AS p_in, (pos_all - pos_in) / (n_all - n_in) AS p_out, pos_all / n_all AS p_all
  FROM inside WHERE n_in < n_all
),
bits AS (
  SELECT *, list_transform([p_all, p_in, p_out], lambda p: CASE WHEN p IN (0, 1) THEN 0 ELSE -p * log2(p) - (1 - p) * log2(1 - p) END) AS h
  FROM rates
),
gains AS (SELECT *, h[1] - (n_in * h[2] + (n_all - n_in) * h[3]) / n_all AS gain FROM bits),
best AS (
  SELECT * FROM (SELECT *, max(gain) OVER (PARTITION BY feature) AS highest FROM gains) WHERE gain >= highest - 1e-9
  QUALIFY row_number() OVER (PARTITION BY feature ORDER BY cut, category) = 1
)
SELECT f.feature, CAST(coalesce((SELECT sum(n) FROM counts c WHERE c.feature = f.feature), 0) AS BIGINT) AS n_runs,
       b.category, b.cut, CAST(b.n_in AS BIGINT) AS n_inside, b.p_in AS band_rate_inside, b.p_out AS band_rate_outside,
       CASE WHEN b.gain >= 1e-9 THEN b.gain ELSE 0 END AS gain
FROM features f LEFT JOIN best b ON b.feature = f.feature
