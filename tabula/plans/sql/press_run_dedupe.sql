-- One row per group of press runs equal in all 40 text columns: the smallest run_id and the group size.
SELECT min(run_id) AS run_id, count(*) AS n_loads,
       run_date, cylinder_no, customer, job_number, grain_screened, ink_color,
       proof_on_ctd_ink, blade_mfg, cylinder_division, paper_type, ink_type, direct_steam,
       solvent_type, type_on_cylinder, press_type, press, unit_number, cylinder_size,
       paper_mill_location, plating_tank, proof_cut, viscosity, caliper, ink_temperature,
       humidity, roughness, blade_pressure, varnish_pct, press_speed, ink_pct,
       solvent_pct, esa_voltage, esa_amperage, wax, hardener, roller_durometer,
       current_density, anode_space_ratio, chrome_content, band_type
FROM press_runs
GROUP BY ALL
