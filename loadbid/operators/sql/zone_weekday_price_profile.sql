WITH $valid_prices,
d AS (
    SELECT zone, price_date, hour,
        AVG(CASE WHEN market = 'mda' THEN price END) AS da,
        AVG(CASE WHEN market = 'mtr' THEN price END) AS rt
    FROM valid_prices GROUP BY ALL
)
SELECT zone, CAST(isodow(price_date) - 1 AS INTEGER) AS weekday, hour,
    AVG(da) AS da_price, AVG(rt) AS rt_price,
    COUNT(CASE WHEN da IS NOT NULL AND rt IS NOT NULL THEN 1 END) AS n_days,
    AVG(CASE WHEN da IS NOT NULL AND rt IS NOT NULL AND rt <> 0 THEN da / rt - 1 END) AS mean_spread
FROM d GROUP BY ALL
