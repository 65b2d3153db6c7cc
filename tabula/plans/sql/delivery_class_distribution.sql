-- Rows per label value, null being its own group.
SELECT caesarean, count(*) AS n FROM deliveries GROUP BY caesarean
