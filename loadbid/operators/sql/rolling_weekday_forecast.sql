WITH $bid_load_rows,
days AS (SELECT CAST(unnest(generate_series(DATE '$first_day', DATE '$last_day', INTERVAL 1 DAY)) AS DATE) AS read_date),
f AS (
    SELECT d.read_date, e.zone, e.element, e.hour, AVG(e.mwh) AS forecast_mwh, COUNT(*) AS n_weeks
    FROM days d JOIN element_load e
      ON e.read_date IN (d.read_date - INTERVAL 7 DAY, d.read_date - INTERVAL 14 DAY,
                         d.read_date - INTERVAL 21 DAY, d.read_date - INTERVAL 28 DAY)
    GROUP BY ALL
)
SELECT f.zone, f.element, f.read_date, f.hour, f.forecast_mwh, f.n_weeks, a.mwh AS actual_mwh
FROM f LEFT JOIN element_load a ON a.zone = f.zone AND a.element = f.element AND a.read_date = f.read_date AND a.hour = f.hour
