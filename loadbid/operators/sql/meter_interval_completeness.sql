WITH $valid_readings
SELECT client_id, read_date, COUNT(DISTINCT norm_time) AS n_times, COUNT(DISTINCT hour) AS n_hours,
    COUNT(DISTINCT hour) = 24 AS complete, COUNT(*) AS n_rows
FROM valid_readings GROUP BY ALL
