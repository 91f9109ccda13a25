SELECT client_id, read_date, read_time, kwh, kvarh, MIN(loaded_at) AS loaded_at
FROM meter_readings GROUP BY client_id, read_date, read_time, kwh, kvarh
