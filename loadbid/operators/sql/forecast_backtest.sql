WITH $bid_load_rows,
days AS (SELECT CAST(unnest(generate_series(DATE '$first_day', DATE '$last_day', INTERVAL 1 DAY)) AS DATE) AS bid_date),
f AS (
    SELECT d.bid_date, e.zone, e.element, e.hour, AVG(e.mwh) AS forecast_mwh
    FROM days d JOIN element_load e
      ON e.read_date IN (d.bid_date - INTERVAL 7 DAY, d.bid_date - INTERVAL 14 DAY)
    GROUP BY ALL
),
a AS (
    SELECT read_date AS bid_date, zone, element, hour, mwh AS actual_mwh FROM element_load
    WHERE read_date BETWEEN DATE '$first_day' AND DATE '$last_day'
),
j AS (
    SELECT COALESCE(f.bid_date, a.bid_date) AS bid_date, COALESCE(f.zone, a.zone) AS zone,
        COALESCE(f.element, a.element) AS element,
        COALESCE(f.forecast_mwh, 0) AS fm, COALESCE(a.actual_mwh, 0) AS am
    FROM f FULL JOIN a ON f.bid_date = a.bid_date AND f.zone = a.zone AND f.element = a.element AND f.hour = a.hour
)
SELECT bid_date, zone, element, COUNT(*) AS n_hours, SUM(fm) AS forecast_mwh, SUM(am) AS actual_mwh,
    SUM(abs(am - fm)) AS abs_error_mwh
FROM j GROUP BY ALL
