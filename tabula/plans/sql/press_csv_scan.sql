-- Schema of the headerless press exports with positional names _c0.._c39, inferred types and null counts.
WITH l AS (SELECT regexp_replace(line, '\r$', '') AS text FROM press_export_lines),
recs AS (SELECT string_split(text, ',') AS p FROM l WHERE text <> ''),
vals AS (SELECT t.i, NULLIF(recs.p[t.i + 1], '') AS v FROM recs, (SELECT range AS i FROM range(40)) t)
SELECT CAST(i AS INTEGER) AS position, '_c' || CAST(i AS VARCHAR) AS name,
       CASE WHEN bool_and(v IS NULL OR (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL)) THEN 'int'
            WHEN bool_and(v IS NULL OR (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL)) THEN 'bigint'
            WHEN bool_and(v IS NULL OR regexp_full_match(v, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')) THEN 'double'
            ELSE 'string' END AS data_type,
       count(*) - count(v) AS n_null, count(v) AS n_non_null
FROM vals
GROUP BY i
ORDER BY i
