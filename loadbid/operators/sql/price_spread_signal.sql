WITH $valid_prices,
profile AS (
    SELECT zone, hour,
        AVG(CASE WHEN market = 'mda' THEN price END) AS da_price,
        AVG(CASE WHEN market = 'mtr' THEN price END) AS rt_price
    FROM valid_prices
    WHERE price_date IN (DATE '$bid_date' - INTERVAL 7 DAY, DATE '$bid_date' - INTERVAL 14 DAY)
      AND zone IN (SELECT zone FROM meter_registry WHERE zone IS NOT NULL)
    GROUP BY zone, hour
),
s AS (
    SELECT *, CASE
        WHEN rt_price IS NULL THEN NULL
        WHEN rt_price = 0 THEN CASE WHEN da_price > 0 THEN 'Infinity'::DOUBLE WHEN da_price < 0 THEN '-Infinity'::DOUBLE END
        WHEN da_price IS NULL THEN 0.0
        ELSE da_price / rt_price - 1 END AS spread
    FROM profile
)
SELECT zone, hour, da_price, rt_price, spread,
    CASE WHEN spread <= -0.3 THEN 1.2e0 WHEN spread >= 0.3 THEN 0.6e0 ELSE 0.9e0 END AS factor,
    COALESCE(spread <= -0.3 OR spread >= 0.3, false) AS changed
FROM s
