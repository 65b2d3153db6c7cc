-- Press export lines of exactly 40 fields, loaded as text exactly as written.
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM press_export_lines),
f AS (SELECT file_name, line_no, string_split(text, ',') AS p FROM l WHERE text <> '')
SELECT file_name, line_no,
       p[1] AS run_date,
       p[2] AS cylinder_no,
       p[3] AS customer,
       p[4] AS job_number,
       p[5] AS grain_screened,
       p[6] AS ink_color,
       p[7] AS proof_on_ctd_ink,
       p[8] AS blade_mfg,
       p[9] AS cylinder_division,
       p[10] AS paper_type,
       p[11] AS ink_type,
       p[12] AS direct_steam,
       p[13] AS solvent_type,
       p[14] AS type_on_cylinder,
       p[15] AS press_type,
       p[16] AS press,
       p[17] AS unit_number,
       p[18] AS cylinder_size,
       p[19] AS paper_mill_location,
       p[20] AS plating_tank,
       p[21] AS proof_cut,
       p[22] AS viscosity,
       p[23] AS caliper,
       p[24] AS ink_temperature,
       p[25] AS humidity,
       p[26] AS roughness,
       p[27] AS blade_pressure,
       p[28] AS varnish_pct,
       p[29] AS press_speed,
       p[30] AS ink_pct,
       p[31] AS solvent_pct,
       p[32] AS esa_voltage,
       p[33] AS esa_amperage,
       p[34] AS wax,
       p[35] AS hardener,
       p[36] AS roller_durometer,
       p[37] AS current_density,
       p[38] AS anode_space_ratio,
       p[39] AS chrome_content,
       p[40] AS band_type
FROM f
WHERE len(p) = 40
