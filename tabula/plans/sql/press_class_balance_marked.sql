-- Folded label counts and shares before and after dropping runs with a null or a '?' marker.
WITH flagged AS (SELECT lower(trim(band_type)) AS label,
                        (run_id IS NOT NULL AND run_date IS NOT NULL AND cylinder_no IS NOT NULL AND customer IS NOT NULL AND job_number IS NOT NULL
  AND grain_screened IS NOT NULL AND ink_color IS NOT NULL AND proof_on_ctd_ink IS NOT NULL AND blade_mfg IS NOT NULL AND cylinder_division IS NOT NULL
  AND paper_type IS NOT NULL AND ink_type IS NOT NULL AND direct_steam IS NOT NULL AND solvent_type IS NOT NULL AND type_on_cylinder IS NOT NULL
  AND press_type IS NOT NULL AND press IS NOT NULL AND unit_number IS NOT NULL AND cylinder_size IS NOT NULL AND paper_mill_location IS NOT NULL
  AND plating_tank IS NOT NULL AND proof_cut IS NOT NULL AND viscosity IS NOT NULL AND caliper IS NOT NULL AND ink_temperature IS NOT NULL
  AND humidity IS NOT NULL AND roughness IS NOT NULL AND blade_pressure IS NOT NULL AND varnish_pct IS NOT NULL AND press_speed IS NOT NULL
  AND ink_pct IS NOT NULL AND solvent_pct IS NOT NULL AND esa_voltage IS NOT NULL AND esa_amperage IS NOT NULL AND wax IS NOT NULL
  AND hardener IS NOT NULL AND roller_durometer IS NOT NULL AND current_density IS NOT NULL AND anode_space_ratio IS NOT NULL AND chrome_content IS NOT NULL
  AND band_type IS NOT NULL
  AND run_date <> '?' AND cylinder_no <> '?' AND customer <> '?' AND job_number <> '?' AND grain_screened <> '?'
  AND ink_color <> '?' AND proof_on_ctd_ink <> '?' AND blade_mfg <> '?' AND cylinder_division <> '?' AND paper_type <> '?'
  AND ink_type <> '?' AND direct_steam <> '?' AND solvent_type <> '?' AND type_on_cylinder <> '?' AND press_type <> '?'
  AND press <> '?' AND unit_number <> '?' AND cylinder_size <> '?' AND paper_mill_location <> '?' AND plating_tank <> '?'
  AND proof_cut <> '?' AND viscosity <> '?' AND caliper <> '?' AND ink_temperature <> '?' AND humidity <> '?'
  AND roughness <> '?' AND blade_pressure <> '?' AND varnish_pct <> '?' AND press_speed <> '?' AND ink_pct <> '?'
  AND solvent_pct <> '?' AND esa_voltage <> '?' AND esa_amperage <> '?' AND wax <> '?' AND hardener <> '?'
  AND roller_durometer <> '?' AND current_density <> '?' AND anode_space_ratio <> '?' AND chrome_content <> '?' AND band_type <> '?') AS kept
                 FROM press_runs),
counted AS (SELECT label, count(*) AS n_before, count(*) FILTER (WHERE kept) AS n_after FROM flagged GROUP BY label)
SELECT label, n_before, n_after,
       CAST(n_before AS DOUBLE) / CAST(sum(n_before) OVER () AS DOUBLE) AS share_before,
       CASE WHEN sum(n_after) OVER () > 0 THEN CAST(n_after AS DOUBLE) / CAST(sum(n_after) OVER () AS DOUBLE) END AS share_after
FROM counted
