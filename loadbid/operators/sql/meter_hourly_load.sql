WITH $bid_load_rows
SELECT zone, element, client, meter, read_date, hour, SUM(kwh) AS kwh
FROM bid_load_rows GROUP BY ALL
