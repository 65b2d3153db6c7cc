-- Clinic CSV export lines loaded under the declared schema: 7 fields, each empty or an integer that fits.
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM delivery_export_lines),
f AS (SELECT file_name, line_no, string_split(text, ',') AS p FROM l WHERE text <> '' AND text <> 'record_id,age,delivery_number,delivery_time,blood_pressure,heart_problem,caesarean'),
ok AS (SELECT * FROM f
       WHERE len(p) = 7 AND
            (trim(p[1]) = '' OR (regexp_full_match(trim(p[1]), '-?[0-9]+') AND TRY_CAST(trim(p[1]) AS BIGINT) IS NOT NULL)) AND
            (trim(p[2]) = '' OR (regexp_full_match(trim(p[2]), '-?[0-9]+') AND TRY_CAST(trim(p[2]) AS INTEGER) IS NOT NULL)) AND
            (trim(p[3]) = '' OR (regexp_full_match(trim(p[3]), '-?[0-9]+') AND TRY_CAST(trim(p[3]) AS INTEGER) IS NOT NULL)) AND
            (trim(p[4]) = '' OR (regexp_full_match(trim(p[4]), '-?[0-9]+') AND TRY_CAST(trim(p[4]) AS INTEGER) IS NOT NULL)) AND
            (trim(p[5]) = '' OR (regexp_full_match(trim(p[5]), '-?[0-9]+') AND TRY_CAST(trim(p[5]) AS INTEGER) IS NOT NULL)) AND
            (trim(p[6]) = '' OR (regexp_full_match(trim(p[6]), '-?[0-9]+') AND TRY_CAST(trim(p[6]) AS INTEGER) IS NOT NULL)) AND
            (trim(p[7]) = '' OR (regexp_full_match(trim(p[7]), '-?[0-9]+') AND TRY_CAST(trim(p[7]) AS INTEGER) IS NOT NULL)))
SELECT file_name, line_no,
       CAST(NULLIF(trim(p[1]), '') AS BIGINT) AS record_id,
       CAST(NULLIF(trim(p[2]), '') AS INTEGER) AS age,
       CAST(NULLIF(trim(p[3]), '') AS INTEGER) AS delivery_number,
       CAST(NULLIF(trim(p[4]), '') AS INTEGER) AS delivery_time,
       CAST(NULLIF(trim(p[5]), '') AS INTEGER) AS blood_pressure,
       CAST(NULLIF(trim(p[6]), '') AS INTEGER) AS heart_problem,
       CAST(NULLIF(trim(p[7]), '') AS INTEGER) AS caesarean
FROM ok
