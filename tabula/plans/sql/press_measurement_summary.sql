-- Count, missing count, minimum, maximum and mean of each parsed press measurement.
WITH parsed AS (SELECT CASE WHEN regexp_full_match(trim(proof_cut), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(proof_cut) AS DOUBLE) END AS proof_cut,
       CASE WHEN regexp_full_match(trim(viscosity), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(viscosity) AS DOUBLE) END AS viscosity,
       CASE WHEN regexp_full_match(trim(caliper), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(caliper) AS DOUBLE) END AS caliper,
       CASE WHEN regexp_full_match(trim(ink_temperature), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(ink_temperature) AS DOUBLE) END AS ink_temperature,
       CASE WHEN regexp_full_match(trim(humidity), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(humidity) AS DOUBLE) END AS humidity,
       CASE WHEN regexp_full_match(trim(roughness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(roughness) AS DOUBLE) END AS roughness,
       CASE WHEN regexp_full_match(trim(blade_pressure), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(blade_pressure) AS DOUBLE) END AS blade_pressure,
       CASE WHEN regexp_full_match(trim(varnish_pct), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(varnish_pct) AS DOUBLE) END AS varnish_pct,
       CASE WHEN regexp_full_match(trim(press_speed), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(press_speed) AS DOUBLE) END AS press_speed,
       CASE WHEN regexp_full_match(trim(ink_pct), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(ink_pct) AS DOUBLE) END AS ink_pct,
       CASE WHEN regexp_full_match(trim(solvent_pct), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(solvent_pct) AS DOUBLE) END AS solvent_pct,
       CASE WHEN regexp_full_match(trim(esa_voltage), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(esa_voltage) AS DOUBLE) END AS esa_voltage,
       CASE WHEN regexp_full_match(trim(esa_amperage), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(esa_amperage) AS DOUBLE) END AS esa_amperage,
       CASE WHEN regexp_full_match(trim(wax), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(wax) AS DOUBLE) END AS wax,
       CASE WHEN regexp_full_match(trim(hardener), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(hardener) AS DOUBLE) END AS hardener,
       CASE WHEN regexp_full_match(trim(roller_durometer), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(roller_durometer) AS DOUBLE) END AS roller_durometer,
       CASE WHEN regexp_full_match(trim(current_density), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(current_density) AS DOUBLE) END AS current_density,
       CASE WHEN regexp_full_match(trim(anode_space_ratio), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(anode_space_ratio) AS DOUBLE) END AS anode_space_ratio,
       CASE WHEN regexp_full_match(trim(chrome_content), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(chrome_content) AS DOUBLE) END AS chrome_content FROM press_runs)
SELECT 'proof_cut' AS "column", count(proof_cut) AS n_non_null, count(*) - count(proof_cut) AS n_missing, min(proof_cut) AS min_value, max(proof_cut) AS max_value, avg(proof_cut) AS mean_value FROM parsed
UNION ALL
SELECT 'viscosity' AS "column", count(viscosity) AS n_non_null, count(*) - count(viscosity) AS n_missing, min(viscosity) AS min_value, max(viscosity) AS max_value, avg(viscosity) AS mean_value FROM parsed
UNION ALL
SELECT 'caliper' AS "column", count(caliper) AS n_non_null, count(*) - count(caliper) AS n_missing, min(caliper) AS min_value, max(caliper) AS max_value, avg(caliper) AS mean_value FROM parsed
UNION ALL
SELECT 'ink_temperature' AS "column", count(ink_temperature) AS n_non_null, count(*) - count(ink_temperature) AS n_missing, min(ink_temperature) AS min_value, max(ink_temperature) AS max_value, avg(ink_temperature) AS mean_value FROM parsed
UNION ALL
SELECT 'humidity' AS "column", count(humidity) AS n_non_null, count(*) - count(humidity) AS n_missing, min(humidity) AS min_value, max(humidity) AS max_value, avg(humidity) AS mean_value FROM parsed
UNION ALL
SELECT 'roughness' AS "column", count(roughness) AS n_non_null, count(*) - count(roughness) AS n_missing, min(roughness) AS min_value, max(roughness) AS max_value, avg(roughness) AS mean_value FROM parsed
UNION ALL
SELECT 'blade_pressure' AS "column", count(blade_pressure) AS n_non_null, count(*) - count(blade_pressure) AS n_missing, min(blade_pressure) AS min_value, max(blade_pressure) AS max_value, avg(blade_pressure) AS mean_value FROM parsed
UNION ALL
SELECT 'varnish_pct' AS "column", count(varnish_pct) AS n_non_null, count(*) - count(varnish_pct) AS n_missing, min(varnish_pct) AS min_value, max(varnish_pct) AS max_value, avg(varnish_pct) AS mean_value FROM parsed
UNION ALL
SELECT 'press_speed' AS "column", count(press_speed) AS n_non_null, count(*) - count(press_speed) AS n_missing, min(press_speed) AS min_value, max(press_speed) AS max_value, avg(press_speed) AS mean_value FROM parsed
UNION ALL
SELECT 'ink_pct' AS "column", count(ink_pct) AS n_non_null, count(*) - count(ink_pct) AS n_missing, min(ink_pct) AS min_value, max(ink_pct) AS max_value, avg(ink_pct) AS mean_value FROM parsed
UNION ALL
SELECT 'solvent_pct' AS "column", count(solvent_pct) AS n_non_null, count(*) - count(solvent_pct) AS n_missing, min(solvent_pct) AS min_value, max(solvent_pct) AS max_value, avg(solvent_pct) AS mean_value FROM parsed
UNION ALL
SELECT 'esa_voltage' AS "column", count(esa_voltage) AS n_non_null, count(*) - count(esa_voltage) AS n_missing, min(esa_voltage) AS min_value, max(esa_voltage) AS max_value, avg(esa_voltage) AS mean_value FROM parsed
UNION ALL
SELECT 'esa_amperage' AS "column", count(esa_amperage) AS n_non_null, count(*) - count(esa_amperage) AS n_missing, min(esa_amperage) AS min_value, max(esa_amperage) AS max_value, avg(esa_amperage) AS mean_value FROM parsed
UNION ALL
SELECT 'wax' AS "column", count(wax) AS n_non_null, count(*) - count(wax) AS n_missing, min(wax) AS min_value, max(wax) AS max_value, avg(wax) AS mean_value FROM parsed
UNION ALL
SELECT 'hardener' AS "column", count(hardener) AS n_non_null, count(*) - count(hardener) AS n_missing, min(hardener) AS min_value, max(hardener) AS max_value, avg(hardener) AS mean_value FROM parsed
UNION ALL
SELECT 'roller_durometer' AS "column", count(roller_durometer) AS n_non_null, count(*) - count(roller_durometer) AS n_missing, min(roller_durometer) AS min_value, max(roller_durometer) AS max_value, avg(roller_durometer) AS mean_value FROM parsed
UNION ALL
SELECT 'current_density' AS "column", count(current_density) AS n_non_null, count(*) - count(current_density) AS n_missing, min(current_density) AS min_value, max(current_density) AS max_value, avg(current_density) AS mean_value FROM parsed
UNION ALL
SELECT 'anode_space_ratio' AS "column", count(anode_space_ratio) AS n_non_null, count(*) - count(anode_space_ratio) AS n_missing, min(anode_space_ratio) AS min_value, max(anode_space_ratio) AS max_value, avg(anode_space_ratio) AS mean_value FROM parsed
UNION ALL
SELECT 'chrome_content' AS "column", count(chrome_content) AS n_non_null, count(*) - count(chrome_content) AS n_missing, min(chrome_content) AS min_value, max(chrome_content) AS max_value, avg(chrome_content) AS mean_value FROM parsed
