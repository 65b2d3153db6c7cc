-- Per clinic: rows, labelled rows, caesarean rows and the caesarean share of labelled rows.
SELECT clinic_id,
       count(*) AS n_rows,
       count(caesarean) AS n_labelled,
       count(*) FILTER (WHERE caesarean = 1) AS n_positive,
       CASE WHEN count(caesarean) > 0
            THEN CAST(count(*) FILTER (WHERE caesarean = 1) AS DOUBLE) / CAST(count(caesarean) AS DOUBLE) END AS positive_rate
FROM deliveries
GROUP BY clinic_id
