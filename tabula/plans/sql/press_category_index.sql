-- Frequency numbering of the 35 press features as stored, over complete runs, ties by text.
WITH complete AS (SELECT * FROM press_runs
  WHERE run_id IS NOT NULL AND run_date IS NOT NULL AND cylinder_no IS NOT NULL AND customer IS NOT NULL AND job_number IS NOT NULL
  AND grain_screened IS NOT NULL AND ink_color IS NOT NULL AND proof_on_ctd_ink IS NOT NULL AND blade_mfg IS NOT NULL AND cylinder_division IS NOT NULL
  AND paper_type IS NOT NULL AND ink_type IS NOT NULL AND direct_steam IS NOT NULL AND solvent_type IS NOT NULL AND type_on_cylinder IS NOT NULL
  AND press_type IS NOT NULL AND press IS NOT NULL AND unit_number IS NOT NULL AND cylinder_size IS NOT NULL AND paper_mill_location IS NOT NULL
  AND plating_tank IS NOT NULL AND proof_cut IS NOT NULL AND viscosity IS NOT NULL AND caliper IS NOT NULL AND ink_temperature IS NOT NULL
  AND humidity IS NOT NULL AND roughness IS NOT NULL AND blade_pressure IS NOT NULL AND varnish_pct IS NOT NULL AND press_speed IS NOT NULL
  AND ink_pct IS NOT NULL AND solvent_pct IS NOT NULL AND esa_voltage IS NOT NULL AND esa_amperage IS NOT NULL AND wax IS NOT NULL
  AND hardener IS NOT NULL AND roller_durometer IS NOT NULL AND current_density IS NOT NULL AND anode_space_ratio IS NOT NULL AND chrome_content IS NOT NULL
  AND band_type IS NOT NULL),
long AS (UNPIVOT (SELECT grain_screened, ink_color, proof_on_ctd_ink, blade_mfg, cylinder_division, paper_type,
       ink_type, direct_steam, solvent_type, type_on_cylinder, press_type, press,
       unit_number, cylinder_size, paper_mill_location, plating_tank, proof_cut, viscosity,
       caliper, ink_temperature, humidity, roughness, blade_pressure, varnish_pct,
       press_speed, ink_pct, solvent_pct, esa_voltage, esa_amperage, wax,
       hardener, roller_durometer, current_density, anode_space_ratio, chrome_content FROM complete)
         ON grain_screened, ink_color, proof_on_ctd_ink, blade_mfg, cylinder_division, paper_type,
            ink_type, direct_steam, solvent_type, type_on_cylinder, press_type, press,
            unit_number, cylinder_size, paper_mill_location, plating_tank, proof_cut, viscosity,
            caliper, ink_temperature, humidity, roughness, blade_pressure, varnish_pct,
            press_speed, ink_pct, solvent_pct, esa_voltage, esa_amperage, wax,
            hardener, roller_durometer, current_density, anode_space_ratio, chrome_content
         INTO NAME feature VALUE value),
counts AS (SELECT feature, value, count(*) AS n FROM long GROUP BY feature, value)
SELECT feature, value, n,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, value ASC) - 1 AS INTEGER) AS category_index
FROM counts
