WITH $bid_load_rows
SELECT zone, read_date, SUM(kwh) / 1000.0 AS mwh, COUNT(*) AS n_rows
FROM bid_load_rows
WHERE loaded_at < CAST(read_date AS TIMESTAMP) + INTERVAL 3 DAY
GROUP BY zone, read_date
