WITH $bids,
days AS (SELECT CAST(unnest(generate_series(DATE '$first_day', DATE '$last_day', INTERVAL 1 DAY)) AS DATE) AS day),
past AS (
    SELECT day, zone, element, hour, AVG(mwh) AS expected
    FROM days JOIN element_load ON read_date IN (day - INTERVAL 7 DAY, day - INTERVAL 14 DAY) GROUP BY ALL
),
paid AS (
    SELECT price_date AS day, zone, hour, AVG(price) FILTER (market = 'mda') AS da, AVG(price) FILTER (market = 'mtr') AS rt
    FROM valid_prices WHERE price_date BETWEEN DATE '$first_day' AND DATE '$last_day' GROUP BY ALL
),
usual AS (SELECT zone, hour, AVG(da) AS usual_da, AVG(rt) AS usual_rt FROM paid GROUP BY ALL),
replayed AS (
    SELECT b.zone, d.day, b.bid_mwh AS bid, COALESCE(da, usual_da) AS da, COALESCE(rt, usual_rt) AS rt,
        GREATEST(b.baseline_mwh + COALESCE(e.mwh, 0) - COALESCE(f.expected, 0), 0) AS load
    FROM bids b CROSS JOIN days d JOIN usual u ON u.zone = b.zone AND u.hour = b.hour
    LEFT JOIN paid p ON p.day = d.day AND p.zone = b.zone AND p.hour = b.hour
    LEFT JOIN element_load e ON e.read_date = d.day AND e.zone = b.zone AND e.element = b.element AND e.hour = b.hour
    LEFT JOIN past f ON f.day = d.day AND f.zone = b.zone AND f.element = b.element AND f.hour = b.hour
    WHERE usual_da IS NOT NULL AND usual_rt IS NOT NULL
),
costs AS (
    SELECT zone, day, SUM(bid * da + (load - bid) * rt) AS cost FROM replayed GROUP BY GROUPING SETS ((zone, day), (day))
)
SELECT zone, AVG(cost) AS mean_cost, list_sort(list(cost))[24] AS p95_cost, MAX(cost) AS worst_cost,
    arg_max(day, (cost, DATE '$last_day' - day)) AS worst_date
FROM costs GROUP BY zone
