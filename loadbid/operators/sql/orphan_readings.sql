SELECT client_id, COUNT(*) AS n_rows, MIN(read_date) AS first_date, MAX(read_date) AS last_date,
    COALESCE(SUM(kwh), 0) AS kwh
FROM meter_readings WHERE client_id NOT IN (SELECT client_id FROM meter_registry)
GROUP BY client_id
