SELECT g.client, r.read_date, COALESCE(SUM(r.kwh), 0) AS kwh, COUNT(DISTINCT r.client_id) AS n_points
FROM meter_readings r JOIN meter_registry g ON r.client_id = g.client_id
WHERE r.read_date IS NOT NULL AND g.client IS NOT NULL
GROUP BY ALL
