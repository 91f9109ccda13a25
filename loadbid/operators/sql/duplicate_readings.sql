SELECT client_id, read_date, read_time, COUNT(*) AS n_rows,
    COUNT(DISTINCT (kwh, kvarh)) AS n_values, MIN(loaded_at) AS first_loaded, MAX(loaded_at) AS last_loaded,
    COUNT(DISTINCT (kwh, kvarh)) > 1 AS corrected
FROM meter_readings GROUP BY ALL HAVING COUNT(*) >= 2
