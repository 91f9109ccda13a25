WITH $valid_readings,
f AS (
    SELECT m.*,
        m.read_time IS NULL OR NOT COALESCE(
            regexp_full_match(regexp_extract(m.read_time, '[^ ]*$$'), '[0-9]+:[0-9]+:[0-9]+')
            AND TRY_CAST(split_part(regexp_extract(m.read_time, '[^ ]*$$'), ':', 1) AS INTEGER) BETWEEN 0 AND 24
            AND TRY_CAST(split_part(regexp_extract(m.read_time, '[^ ]*$$'), ':', 2) AS INTEGER) BETWEEN 0 AND 59
            AND TRY_CAST(split_part(regexp_extract(m.read_time, '[^ ]*$$'), ':', 3) AS INTEGER) BETWEEN 0 AND 59, false)
        AS bad_time,
        m.client_id NOT IN (SELECT client_id FROM meter_registry) AS orphan
    FROM meter_readings m
),
d AS (
    SELECT read_date, COUNT(*) AS n_distinct
    FROM (SELECT DISTINCT * FROM meter_readings) GROUP BY read_date
)
SELECT f.read_date, COUNT(*) AS n_rows,
    COUNT(CASE WHEN bad_time THEN 1 END) AS bad_time,
    COUNT(CASE WHEN kwh IS NULL THEN 1 END) AS null_kwh,
    COUNT(CASE WHEN kwh = 0 THEN 1 END) AS zero_kwh,
    COUNT(CASE WHEN kwh < 0 THEN 1 END) AS negative_kwh,
    COUNT(CASE WHEN orphan THEN 1 END) AS orphan,
    COUNT(*) - ANY_VALUE(d.n_distinct) AS repeats
FROM f JOIN d ON f.read_date IS NOT DISTINCT FROM d.read_date
GROUP BY f.read_date
