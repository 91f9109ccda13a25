WITH $valid_prices,
m AS (
    SELECT zone, price_date, hour_ending,
        AVG(CASE WHEN market = 'mda' THEN price END) AS da_price,
        AVG(CASE WHEN market = 'mtr' THEN price END) AS rt_price
    FROM valid_prices WHERE price IS NOT NULL GROUP BY ALL
),
s AS (
    SELECT *, CASE
        WHEN rt_price = 0 THEN CASE WHEN da_price > 0 THEN 'Infinity'::DOUBLE WHEN da_price < 0 THEN '-Infinity'::DOUBLE END
        ELSE da_price / rt_price - 1 END AS spread
    FROM m WHERE da_price IS NOT NULL AND rt_price IS NOT NULL
)
SELECT zone, price_date, hour_ending, da_price, rt_price, spread,
    CASE WHEN spread >= 0.3 THEN 'da_high' ELSE 'rt_high' END AS direction
FROM s WHERE spread >= 0.3 OR spread <= -0.3
