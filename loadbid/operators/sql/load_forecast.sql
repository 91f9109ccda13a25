WITH $bid_load_rows
SELECT zone, element, CAST(isodow(DATE '$bid_date') - 1 AS INTEGER) AS weekday, hour,
    AVG(mwh) AS baseline_mwh, DATE '$bid_date' AS bid_date
FROM element_load
WHERE read_date BETWEEN DATE '$bid_date' - INTERVAL 15 DAY AND DATE '$bid_date' - INTERVAL 1 DAY
  AND isodow(read_date) = isodow(DATE '$bid_date')
GROUP BY zone, element, hour
