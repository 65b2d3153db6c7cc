-- Per press text column: nulls, '?' markers, distinct values as stored and after cleaning.
SELECT "column", n_null, n_marker, n_distinct_raw, n_distinct_clean FROM (
SELECT 0 AS ord, 'run_date' AS "column", count(*) - count(run_date) AS n_null, count(*) FILTER (WHERE run_date = '?') AS n_marker, count(DISTINCT run_date) AS n_distinct_raw, count(DISTINCT CASE WHEN run_date <> '?' THEN upper(trim(run_date)) END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 1 AS ord, 'cylinder_no' AS "column", count(*) - count(cylinder_no) AS n_null, count(*) FILTER (WHERE cylinder_no = '?') AS n_marker, count(DISTINCT cylinder_no) AS n_distinct_raw, count(DISTINCT CASE WHEN cylinder_no <> '?' THEN upper(trim(cylinder_no)) END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 2 AS ord, 'customer' AS "column", count(*) - count(customer) AS n_null, count(*) FILTER (WHERE customer = '?') AS n_marker, count(DISTINCT customer) AS n_distinct_raw, count(DISTINCT CASE WHEN customer <> '?' THEN upper(trim(customer)) END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 3 AS ord, 'job_number' AS "column", count(*) - count(job_number) AS n_null, count(*) FILTER (WHERE job_number = '?') AS n_marker, count(DISTINCT job_number) AS n_distinct_raw, count(DISTINCT CASE WHEN job_number <> '?' THEN upper(trim(job_number)) END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 4 AS ord, 'grain_screened' AS "column", count(*) - count(grain_screened) AS n_null, count(*) FILTER (WHERE grain_screened = '?') AS n_marker, count(DISTINCT grain_screened) AS n_distinct_raw, count(DISTINCT CASE WHEN grain_screened <> '?' THEN upper(trim(grain_screened)) END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 5 AS ord, 'ink_color' AS "column", count(*) - count(ink_color) AS n_null, count(*) FILTER (WHERE ink_color = '?') AS n_marker, count(DISTINCT ink_color) AS n_distinct_raw, count(DISTINCT CASE WHEN ink_color <> '?' THEN upper(trim(ink_color)) END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 6 AS ord, 'proof_on_ctd_ink' AS "column", count(*) - count(proof_on_ctd_ink) AS n_null, count(*) FILTER (WHERE proof_on_ctd_ink = '?') AS n_marker, count(DISTINCT proof_on_ctd_ink) AS n_distinct_raw, count(DISTINCT CASE WHEN proof_on_ctd_ink <> '?' THEN upper(trim(proof_on_ctd_ink)) END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 7 AS ord, 'blade_mfg' AS "column", count(*) - count(blade_mfg) AS n_null, count(*) FILTER (WHERE blade_mfg = '?') AS n_marker, count(DISTINCT blade_mfg) AS n_distinct_raw, count(DISTINCT CASE WHEN blade_mfg <> '?' THEN upper(trim(blade_mfg)) END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 8 AS ord, 'cylinder_division' AS "column", count(*) - count(cylinder_division) AS n_null, count(*) FILTER (WHERE cylinder_division = '?') AS n_marker, count(DISTINCT cylinder_division) AS n_distinct_raw, count(DISTINCT CASE WHEN cylinder_division <> '?' THEN upper(trim(cylinder_division)) END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 9 AS ord, 'paper_type' AS "column", count(*) - count(paper_type) AS n_null, count(*) FILTER (WHERE paper_type = '?') AS n_marker, count(DISTINCT paper_type) AS n_distinct_raw, count(DISTINCT CASE WHEN paper_type <> '?' THEN upper(trim(paper_type)) END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 10 AS ord, 'ink_type' AS "column", count(*) - count(ink_type) AS n_null, count(*) FILTER (WHERE ink_type = '?') AS n_marker, count(DISTINCT ink_type) AS n_distinct_raw, count(DISTINCT CASE WHEN ink_type <> '?' THEN upper(trim(ink_type)) END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 11 AS ord, 'direct_steam' AS "column", count(*) - count(direct_steam) AS n_null, count(*) FILTER (WHERE direct_steam = '?') AS n_marker, count(DISTINCT direct_steam) AS n_distinct_raw, count(DISTINCT CASE WHEN direct_steam <> '?' THEN upper(trim(direct_steam)) END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 12 AS ord, 'solvent_type' AS "column", count(*) - count(solvent_type) AS n_null, count(*) FILTER (WHERE solvent_type = '?') AS n_marker, count(DISTINCT solvent_type) AS n_distinct_raw, count(DISTINCT CASE WHEN solvent_type <> '?' THEN upper(trim(solvent_type)) END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 13 AS ord, 'type_on_cylinder' AS "column", count(*) - count(type_on_cylinder) AS n_null, count(*) FILTER (WHERE type_on_cylinder = '?') AS n_marker, count(DISTINCT type_on_cylinder) AS n_distinct_raw, count(DISTINCT CASE WHEN type_on_cylinder <> '?' THEN upper(trim(type_on_cylinder)) END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 14 AS ord, 'press_type' AS "column", count(*) - count(press_type) AS n_null, count(*) FILTER (WHERE press_type = '?') AS n_marker, count(DISTINCT press_type) AS n_distinct_raw, count(DISTINCT CASE WHEN press_type <> '?' THEN upper(trim(press_type)) END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 15 AS ord, 'press' AS "column", count(*) - count(press) AS n_null, count(*) FILTER (WHERE press = '?') AS n_marker, count(DISTINCT press) AS n_distinct_raw, count(DISTINCT CASE WHEN press <> '?' THEN upper(trim(press)) END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 16 AS ord, 'unit_number' AS "column", count(*) - count(unit_number) AS n_null, count(*) FILTER (WHERE unit_number = '?') AS n_marker, count(DISTINCT unit_number) AS n_distinct_raw, count(DISTINCT CASE WHEN unit_number <> '?' THEN upper(trim(unit_number)) END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 17 AS ord, 'cylinder_size' AS "column", count(*) - count(cylinder_size) AS n_null, count(*) FILTER (WHERE cylinder_size = '?') AS n_marker, count(DISTINCT cylinder_size) AS n_distinct_raw, count(DISTINCT CASE WHEN cylinder_size <> '?' THEN upper(trim(cylinder_size)) END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 18 AS ord, 'paper_mill_location' AS "column", count(*) - count(paper_mill_location) AS n_null, count(*) FILTER (WHERE paper_mill_location = '?') AS n_marker, count(DISTINCT paper_mill_location) AS n_distinct_raw, count(DISTINCT CASE WHEN paper_mill_location <> '?' THEN upper(trim(paper_mill_location)) END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 19 AS ord, 'plating_tank' AS "column", count(*) - count(plating_tank) AS n_null, count(*) FILTER (WHERE plating_tank = '?') AS n_marker, count(DISTINCT plating_tank) AS n_distinct_raw, count(DISTINCT CASE WHEN plating_tank <> '?' THEN upper(trim(plating_tank)) END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 20 AS ord, 'proof_cut' AS "column", count(*) - count(proof_cut) AS n_null, count(*) FILTER (WHERE proof_cut = '?') AS n_marker, count(DISTINCT proof_cut) AS n_distinct_raw, count(DISTINCT CASE WHEN proof_cut <> '?' THEN CASE WHEN regexp_full_match(trim(proof_cut), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(proof_cut) AS DOUBLE) END END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 21 AS ord, 'viscosity' AS "column", count(*) - count(viscosity) AS n_null, count(*) FILTER (WHERE viscosity = '?') AS n_marker, count(DISTINCT viscosity) AS n_distinct_raw, count(DISTINCT CASE WHEN viscosity <> '?' THEN CASE WHEN regexp_full_match(trim(viscosity), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(viscosity) AS DOUBLE) END END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 22 AS ord, 'caliper' AS "column", count(*) - count(caliper) AS n_null, count(*) FILTER (WHERE caliper = '?') AS n_marker, count(DISTINCT caliper) AS n_distinct_raw, count(DISTINCT CASE WHEN caliper <> '?' THEN CASE WHEN regexp_full_match(trim(caliper), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(caliper) AS DOUBLE) END END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 23 AS ord, 'ink_temperature' AS "column", count(*) - count(ink_temperature) AS n_null, count(*) FILTER (WHERE ink_temperature = '?') AS n_marker, count(DISTINCT ink_temperature) AS n_distinct_raw, count(DISTINCT CASE WHEN ink_temperature <> '?' THEN CASE WHEN regexp_full_match(trim(ink_temperature), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(ink_temperature) AS DOUBLE) END END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 24 AS ord, 'humidity' AS "column", count(*) - count(humidity) AS n_null, count(*) FILTER (WHERE humidity = '?') AS n_marker, count(DISTINCT humidity) AS n_distinct_raw, count(DISTINCT CASE WHEN humidity <> '?' THEN CASE WHEN regexp_full_match(trim(humidity), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(humidity) AS DOUBLE) END END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 25 AS ord, 'roughness' AS "column", count(*) - count(roughness) AS n_null, count(*) FILTER (WHERE roughness = '?') AS n_marker, count(DISTINCT roughness) AS n_distinct_raw, count(DISTINCT CASE WHEN roughness <> '?' THEN CASE WHEN regexp_full_match(trim(roughness), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(roughness) AS DOUBLE) END END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 26 AS ord, 'blade_pressure' AS "column", count(*) - count(blade_pressure) AS n_null, count(*) FILTER (WHERE blade_pressure = '?') AS n_marker, count(DISTINCT blade_pressure) AS n_distinct_raw, count(DISTINCT CASE WHEN blade_pressure <> '?' THEN CASE WHEN regexp_full_match(trim(blade_pressure), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(blade_pressure) AS DOUBLE) END END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 27 AS ord, 'varnish_pct' AS "column", count(*) - count(varnish_pct) AS n_null, count(*) FILTER (WHERE varnish_pct = '?') AS n_marker, count(DISTINCT varnish_pct) AS n_distinct_raw, count(DISTINCT CASE WHEN varnish_pct <> '?' THEN CASE WHEN regexp_full_match(trim(varnish_pct), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(varnish_pct) AS DOUBLE) END END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 28 AS ord, 'press_speed' AS "column", count(*) - count(press_speed) AS n_null, count(*) FILTER (WHERE press_speed = '?') AS n_marker, count(DISTINCT press_speed) AS n_distinct_raw, count(DISTINCT CASE WHEN press_speed <> '?' THEN CASE WHEN regexp_full_match(trim(press_speed), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(press_speed) AS DOUBLE) END END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 29 AS ord, 'ink_pct' AS "column", count(*) - count(ink_pct) AS n_null, count(*) FILTER (WHERE ink_pct = '?') AS n_marker, count(DISTINCT ink_pct) AS n_distinct_raw, count(DISTINCT CASE WHEN ink_pct <> '?' THEN CASE WHEN regexp_full_match(trim(ink_pct), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(ink_pct) AS DOUBLE) END END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 30 AS ord, 'solvent_pct' AS "column", count(*) - count(solvent_pct) AS n_null, count(*) FILTER (WHERE solvent_pct = '?') AS n_marker, count(DISTINCT solvent_pct) AS n_distinct_raw, count(DISTINCT CASE WHEN solvent_pct <> '?' THEN CASE WHEN regexp_full_match(trim(solvent_pct), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(solvent_pct) AS DOUBLE) END END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 31 AS ord, 'esa_voltage' AS "column", count(*) - count(esa_voltage) AS n_null, count(*) FILTER (WHERE esa_voltage = '?') AS n_marker, count(DISTINCT esa_voltage) AS n_distinct_raw, count(DISTINCT CASE WHEN esa_voltage <> '?' THEN CASE WHEN regexp_full_match(trim(esa_voltage), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(esa_voltage) AS DOUBLE) END END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 32 AS ord, 'esa_amperage' AS "column", count(*) - count(esa_amperage) AS n_null, count(*) FILTER (WHERE esa_amperage = '?') AS n_marker, count(DISTINCT esa_amperage) AS n_distinct_raw, count(DISTINCT CASE WHEN esa_amperage <> '?' THEN CASE WHEN regexp_full_match(trim(esa_amperage), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(esa_amperage) AS DOUBLE) END END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 33 AS ord, 'wax' AS "column", count(*) - count(wax) AS n_null, count(*) FILTER (WHERE wax = '?') AS n_marker, count(DISTINCT wax) AS n_distinct_raw, count(DISTINCT CASE WHEN wax <> '?' THEN CASE WHEN regexp_full_match(trim(wax), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(wax) AS DOUBLE) END END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 34 AS ord, 'hardener' AS "column", count(*) - count(hardener) AS n_null, count(*) FILTER (WHERE hardener = '?') AS n_marker, count(DISTINCT hardener) AS n_distinct_raw, count(DISTINCT CASE WHEN hardener <> '?' THEN CASE WHEN regexp_full_match(trim(hardener), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(hardener) AS DOUBLE) END END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 35 AS ord, 'roller_durometer' AS "column", count(*) - count(roller_durometer) AS n_null, count(*) FILTER (WHERE roller_durometer = '?') AS n_marker, count(DISTINCT roller_durometer) AS n_distinct_raw, count(DISTINCT CASE WHEN roller_durometer <> '?' THEN CASE WHEN regexp_full_match(trim(roller_durometer), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(roller_durometer) AS DOUBLE) END END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 36 AS ord, 'current_density' AS "column", count(*) - count(current_density) AS n_null, count(*) FILTER (WHERE current_density = '?') AS n_marker, count(DISTINCT current_density) AS n_distinct_raw, count(DISTINCT CASE WHEN current_density <> '?' THEN CASE WHEN regexp_full_match(trim(current_density), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(current_density) AS DOUBLE) END END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 37 AS ord, 'anode_space_ratio' AS "column", count(*) - count(anode_space_ratio) AS n_null, count(*) FILTER (WHERE anode_space_ratio = '?') AS n_marker, count(DISTINCT anode_space_ratio) AS n_distinct_raw, count(DISTINCT CASE WHEN anode_space_ratio <> '?' THEN CASE WHEN regexp_full_match(trim(anode_space_ratio), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(anode_space_ratio) AS DOUBLE) END END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 38 AS ord, 'chrome_content' AS "column", count(*) - count(chrome_content) AS n_null, count(*) FILTER (WHERE chrome_content = '?') AS n_marker, count(DISTINCT chrome_content) AS n_distinct_raw, count(DISTINCT CASE WHEN chrome_content <> '?' THEN CASE WHEN regexp_full_match(trim(chrome_content), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(chrome_content) AS DOUBLE) END END) AS n_distinct_clean FROM press_runs
UNION ALL
SELECT 39 AS ord, 'band_type' AS "column", count(*) - count(band_type) AS n_null, count(*) FILTER (WHERE band_type = '?') AS n_marker, count(DISTINCT band_type) AS n_distinct_raw, count(DISTINCT CASE WHEN band_type <> '?' THEN upper(trim(band_type)) END) AS n_distinct_clean FROM press_runs
) ORDER BY ord
