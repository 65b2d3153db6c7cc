-- Per press text column: labelled runs with a '?' marker and their band rate, and runs with a value and theirs.
WITH labelled AS (SELECT *, lower(trim(band_type)) = 'band' AS is_band FROM press_runs WHERE lower(trim(band_type)) IN ('band', 'noband')),
long AS (UNPIVOT (SELECT is_band, run_date, cylinder_no, customer, job_number, grain_screened, ink_color, proof_on_ctd_ink, blade_mfg,
                         cylinder_division, paper_type, ink_type, direct_steam, solvent_type, type_on_cylinder, press_type, press,
                         unit_number, cylinder_size, paper_mill_location, plating_tank, proof_cut, viscosity, caliper, ink_temperature,
                         humidity, roughness, blade_pressure, varnish_pct, press_speed, ink_pct, solvent_pct, esa_voltage, esa_amperage,
                         wax, hardener, roller_durometer, current_density, anode_space_ratio, chrome_content FROM labelled)
         ON run_date, cylinder_no, customer, job_number, grain_screened, ink_color, proof_on_ctd_ink, blade_mfg,
            cylinder_division, paper_type, ink_type, direct_steam, solvent_type, type_on_cylinder, press_type, press,
            unit_number, cylinder_size, paper_mill_location, plating_tank, proof_cut, viscosity, caliper, ink_temperature,
            humidity, roughness, blade_pressure, varnish_pct, press_speed, ink_pct, solvent_pct, esa_voltage, esa_amperage,
            wax, hardener, roller_durometer, current_density, anode_space_ratio, chrome_content
         INTO NAME "column" VALUE value),
counted AS (SELECT "column",
                   count(*) FILTER (WHERE value = '?') AS n_marked,
                   count(*) FILTER (WHERE value = '?' AND is_band) AS n_marked_band,
                   count(*) FILTER (WHERE value <> '?') AS n_unmarked,
                   count(*) FILTER (WHERE value <> '?' AND is_band) AS n_unmarked_band
            FROM long GROUP BY "column")
SELECT "column", n_marked,
       CASE WHEN n_marked > 0 THEN CAST(n_marked_band AS DOUBLE) / CAST(n_marked AS DOUBLE) END AS band_rate_marked,
       n_unmarked,
       CASE WHEN n_unmarked > 0 THEN CAST(n_unmarked_band AS DOUBLE) / CAST(n_unmarked AS DOUBLE) END AS band_rate_unmarked
FROM counted
