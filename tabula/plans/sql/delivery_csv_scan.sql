-- Schema of the clinic exports read with each file's first line as header, with inferred types and null counts.
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM delivery_export_lines),
firsts AS (SELECT file_name, min(line_no) AS first_line FROM l GROUP BY file_name),
marked AS (SELECT l.*, l.line_no = firsts.first_line AS is_first FROM l JOIN firsts ON l.file_name = firsts.file_name),
head AS (SELECT string_split(text, ',') AS names FROM marked WHERE is_first ORDER BY file_name LIMIT 1),
recs AS (SELECT string_split(text, ',') AS p FROM marked WHERE NOT is_first AND text <> ''),
vals AS (SELECT t.i, NULLIF(recs.p[t.i + 1], '') AS v FROM recs, (SELECT range AS i FROM range(7)) t)
SELECT CAST(vals.i AS INTEGER) AS position, head.names[vals.i + 1] AS name,
       CASE WHEN bool_and(v IS NULL OR (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL)) THEN 'int'
            WHEN bool_and(v IS NULL OR (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL)) THEN 'bigint'
            WHEN bool_and(v IS NULL OR regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')) THEN 'double'
            ELSE 'string' END AS data_type,
       count(*) - count(v) AS n_null, count(v) AS n_non_null
FROM vals, head
GROUP BY vals.i, head.names
ORDER BY vals.i
