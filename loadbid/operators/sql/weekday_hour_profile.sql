WITH $bid_load_rows
SELECT zone, element, CAST(isodow(read_date) - 1 AS INTEGER) AS weekday, hour,
    AVG(mwh) AS baseline_mwh, COUNT(*) AS n_days
FROM element_load
WHERE read_date BETWEEN DATE '$bid_date' - INTERVAL 15 DAY AND DATE '$bid_date' - INTERVAL 1 DAY
GROUP BY ALL
