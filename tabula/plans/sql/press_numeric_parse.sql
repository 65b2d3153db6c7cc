-- The 19 press measurements read as decimal numbers; markers and other text become null.
SELECT run_id,
       CASE WHEN regexp_full_match(trim(proof_cut), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(proof_cut) AS DOUBLE) END AS proof_cut,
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
       CASE WHEN regexp_full_match(trim(chrome_content), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(chrome_content) AS DOUBLE) END AS chrome_content
FROM press_runs
