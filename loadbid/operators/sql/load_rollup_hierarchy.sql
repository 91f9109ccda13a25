WITH $bid_load_rows
SELECT 'client' AS level, zone, element, client, read_date, SUM(kwh) / 1000.0 AS mwh FROM bid_load_rows GROUP BY ALL
UNION ALL
SELECT 'element', zone, element, NULL, read_date, SUM(kwh) / 1000.0 FROM bid_load_rows GROUP BY zone, element, read_date
UNION ALL
SELECT 'zone', zone, NULL, NULL, read_date, SUM(kwh) / 1000.0 FROM bid_load_rows GROUP BY zone, read_date
UNION ALL
SELECT 'all', NULL, NULL, NULL, read_date, SUM(kwh) / 1000.0 FROM bid_load_rows GROUP BY read_date
