SELECT read_date, COUNT(*) AS n_rows,
    COUNT(CASE WHEN loaded_at >= CAST(read_date AS TIMESTAMP) + INTERVAL 2 DAY THEN 1 END) AS n_late,
    COUNT(CASE WHEN loaded_at >= CAST(read_date AS TIMESTAMP) + INTERVAL 2 DAY THEN 1 END) / COUNT(*) AS late_share,
    MAX(epoch_us(loaded_at) - epoch_us(CAST(read_date AS TIMESTAMP))) / 3.6e9 AS max_delay_hours,
    COUNT(CASE WHEN loaded_at < CAST(read_date AS TIMESTAMP) THEN 1 END) AS n_before
FROM meter_readings WHERE read_date IS NOT NULL GROUP BY read_date
