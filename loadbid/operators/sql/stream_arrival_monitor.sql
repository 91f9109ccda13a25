WITH $valid_readings,
f AS (
    SELECT m.*, date_trunc('hour', loaded_at) AS window_start,
        NOT EXISTS (
            SELECT 1 FROM valid_readings v
            WHERE v.client_id = m.client_id AND v.read_date IS NOT DISTINCT FROM m.read_date
              AND v.read_time IS NOT DISTINCT FROM m.read_time
        ) AS invalid
    FROM meter_readings m
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, COUNT(*) AS n_rows,
    COUNT(DISTINCT client_id) AS n_clients,
    COUNT(CASE WHEN read_date IS NULL OR read_time IS NULL OR NOT COALESCE(
        regexp_full_match(regexp_extract(read_time, '[^ ]*$$'),
            '0*([0-9]|1[0-9]|2[0-4]):0*([0-9]|[1-5][0-9]):0*([0-9]|[1-5][0-9])'), false) THEN 1 END) AS n_invalid,
    COUNT(CASE WHEN kwh IS NULL THEN 1 END) AS n_null_kwh,
    COUNT(CASE WHEN read_date IS NOT NULL AND loaded_at >= CAST(read_date AS TIMESTAMP) + INTERVAL 2 DAY THEN 1 END) AS n_late
FROM f GROUP BY window_start
