WITH $bid_load_rows
SELECT zone, read_date, hour, SUM(mwh) AS mwh, COUNT(DISTINCT element) AS n_elements
FROM element_load GROUP BY ALL
