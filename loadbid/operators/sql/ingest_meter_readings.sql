WITH $valid_readings
SELECT client_id, read_date, norm_time AS read_time,
    CAST(read_date AS TIMESTAMP) + to_hours(hh % 24) + to_minutes(mm) + to_seconds(ss) AS read_ts,
    CAST(hour AS INTEGER) AS hour, kwh, kvarh, loaded_at
FROM valid_readings
