valid_readings AS (
    SELECT *, hh % 24 AS hour, printf('%02d:%02d:%02d', hh, mm, ss) AS norm_time
    FROM (
        SELECT *,
            TRY_CAST(split_part(tt, ':', 1) AS INTEGER) AS hh,
            TRY_CAST(split_part(tt, ':', 2) AS INTEGER) AS mm,
            TRY_CAST(split_part(tt, ':', 3) AS INTEGER) AS ss
        FROM (SELECT *, regexp_extract(read_time, '[^ ]*$$') AS tt FROM meter_readings)
        WHERE read_date IS NOT NULL AND regexp_full_match(tt, '[0-9]+:[0-9]+:[0-9]+')
    )
    WHERE hh BETWEEN 0 AND 24 AND mm BETWEEN 0 AND 59 AND ss BETWEEN 0 AND 59
)
