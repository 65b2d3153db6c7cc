-- Press runs per label value exactly as stored, null being its own group.
SELECT band_type, count(*) AS n FROM press_runs GROUP BY band_type
