WITH $bid_load_rows,
m AS (
    SELECT zone, element, client_id, read_date, hour, SUM(kwh) AS kwh FROM bid_load_rows
    WHERE read_date BETWEEN DATE '$first_day' AND DATE '$last_day' GROUP BY ALL
),
span AS (SELECT zone, element, client_id, MIN(read_date) AS a, MAX(read_date) AS b FROM m GROUP BY ALL),
days AS (SELECT zone, element, client_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS read_date FROM span),
grid AS (SELECT * FROM days, (SELECT CAST(unnest(range(24)) AS INTEGER) AS hour)),
means AS (SELECT zone, element, client_id, isodow(read_date) AS weekday, hour, AVG(kwh) AS mean FROM m GROUP BY ALL),
f AS (
    SELECT g.*, m.kwh, COALESCE(m.kwh, mean) AS filled FROM grid g LEFT JOIN m USING (zone, element, client_id, read_date, hour)
    LEFT JOIN means n ON n.zone = g.zone AND n.element = g.element AND n.client_id = g.client_id AND n.hour = g.hour
        AND n.weekday = isodow(g.read_date)
)
SELECT zone, element, read_date, hour, SUM(filled) / 1000.0 AS mwh, COALESCE(SUM(kwh), 0) / 1000.0 AS measured_mwh,
    COUNT(*) AS n_points, COUNT(*) - COUNT(kwh) AS n_estimated
FROM f WHERE filled IS NOT NULL GROUP BY ALL
