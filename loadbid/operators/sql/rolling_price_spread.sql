WITH $valid_prices,
d AS (
    SELECT zone, price_date,
        AVG(CASE WHEN market = 'mda' THEN price END) AS da,
        AVG(CASE WHEN market = 'mtr' THEN price END) AS rt
    FROM valid_prices GROUP BY ALL
),
s AS (SELECT zone, price_date, CASE WHEN rt <> 0 THEN da / rt - 1 END AS daily_spread FROM d)
SELECT a.zone, a.price_date, a.daily_spread,
    (SELECT AVG(b.daily_spread) FROM s b
     WHERE b.zone = a.zone AND b.price_date BETWEEN a.price_date - INTERVAL 6 DAY AND a.price_date) AS spread_7d
FROM s a
