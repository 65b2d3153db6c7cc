-- Per folded customer: runs, runs labelled band or noband, band runs and the band share.
WITH folded AS (SELECT upper(trim(customer)) AS customer, lower(trim(band_type)) AS label FROM press_runs)
SELECT customer,
       count(*) AS n_runs,
       count(*) FILTER (WHERE label IN ('band', 'noband')) AS n_labelled,
       count(*) FILTER (WHERE label = 'band') AS n_band,
       CASE WHEN count(*) FILTER (WHERE label IN ('band', 'noband')) > 0
            THEN CAST(count(*) FILTER (WHERE label = 'band') AS DOUBLE)
                 / CAST(count(*) FILTER (WHERE label IN ('band', 'noband')) AS DOUBLE) END AS band_rate
FROM folded
GROUP BY customer
