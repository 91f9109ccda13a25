WITH $bid_load_rows
SELECT zone, element, client, read_date, hour, SUM(kwh) / 1000.0 AS mwh
FROM bid_load_rows GROUP BY ALL
