-- Frequency numbering of the 16 press categories after trimming and upper-casing; null, empty and '?' are missing.
WITH folded AS (SELECT CASE WHEN upper(trim(grain_screened)) IN ('', '?') THEN NULL ELSE upper(trim(grain_screened)) END AS grain_screened,
       CASE WHEN upper(trim(ink_color)) IN ('', '?') THEN NULL ELSE upper(trim(ink_color)) END AS ink_color,
       CASE WHEN upper(trim(proof_on_ctd_ink)) IN ('', '?') THEN NULL ELSE upper(trim(proof_on_ctd_ink)) END AS proof_on_ctd_ink,
       CASE WHEN upper(trim(blade_mfg)) IN ('', '?') THEN NULL ELSE upper(trim(blade_mfg)) END AS blade_mfg,
       CASE WHEN upper(trim(cylinder_division)) IN ('', '?') THEN NULL ELSE upper(trim(cylinder_division)) END AS cylinder_division,
       CASE WHEN upper(trim(paper_type)) IN ('', '?') THEN NULL ELSE upper(trim(paper_type)) END AS paper_type,
       CASE WHEN upper(trim(ink_type)) IN ('', '?') THEN NULL ELSE upper(trim(ink_type)) END AS ink_type,
       CASE WHEN upper(trim(direct_steam)) IN ('', '?') THEN NULL ELSE upper(trim(direct_steam)) END AS direct_steam,
       CASE WHEN upper(trim(solvent_type)) IN ('', '?') THEN NULL ELSE upper(trim(solvent_type)) END AS solvent_type,
       CASE WHEN upper(trim(type_on_cylinder)) IN ('', '?') THEN NULL ELSE upper(trim(type_on_cylinder)) END AS type_on_cylinder,
       CASE WHEN upper(trim(press_type)) IN ('', '?') THEN NULL ELSE upper(trim(press_type)) END AS press_type,
       CASE WHEN upper(trim(press)) IN ('', '?') THEN NULL ELSE upper(trim(press)) END AS press,
       CASE WHEN upper(trim(unit_number)) IN ('', '?') THEN NULL ELSE upper(trim(unit_number)) END AS unit_number,
       CASE WHEN upper(trim(cylinder_size)) IN ('', '?') THEN NULL ELSE upper(trim(cylinder_size)) END AS cylinder_size,
       CASE WHEN upper(trim(paper_mill_location)) IN ('', '?') THEN NULL ELSE upper(trim(paper_mill_location)) END AS paper_mill_location,
       CASE WHEN upper(trim(plating_tank)) IN ('', '?') THEN NULL ELSE upper(trim(plating_tank)) END AS plating_tank
                FROM press_runs),
long AS (UNPIVOT folded ON grain_screened, ink_color, proof_on_ctd_ink, blade_mfg, cylinder_division, paper_type,
            ink_type, direct_steam, solvent_type, type_on_cylinder, press_type, press,
            unit_number, cylinder_size, paper_mill_location, plating_tank INTO NAME feature VALUE value),
counts AS (SELECT feature, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY feature, value)
SELECT feature, value, n,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, value ASC) - 1 AS INTEGER) AS category_index
FROM counts
