WITH d AS (
    SELECT client_id, read_date, SUM(kwh) AS kwh, SUM(kvarh) AS kvarh, COUNT(*) AS n_rows
    FROM meter_readings WHERE read_date IS NOT NULL AND kwh IS NOT NULL AND kvarh IS NOT NULL
    GROUP BY ALL
),
p AS (SELECT *, CASE WHEN NOT (kwh = 0 AND kvarh = 0) THEN kwh / sqrt(kwh * kwh + kvarh * kvarh) END AS power_factor FROM d)
SELECT *, COALESCE(power_factor < 0.9, false) AS low_pf FROM p
