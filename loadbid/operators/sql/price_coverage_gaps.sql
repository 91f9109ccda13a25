WITH $valid_prices,
span AS (SELECT MIN(price_date) AS lo, MAX(price_date) AS hi FROM valid_prices),
dates AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS price_date FROM span),
zones AS (SELECT DISTINCT zone FROM meter_registry WHERE zone IS NOT NULL),
grid AS (
    SELECT z.zone, d.price_date, h.hour_ending, m.market
    FROM zones z, dates d, (SELECT CAST(unnest(range(1, 25)) AS INTEGER) AS hour_ending) h,
        (SELECT unnest(['mda', 'mtr']) AS market) m
)
SELECT * FROM grid g
WHERE NOT EXISTS (
    SELECT 1 FROM valid_prices p
    WHERE p.price IS NOT NULL AND p.zone = g.zone AND p.price_date = g.price_date
      AND p.hour_ending = g.hour_ending AND p.market = g.market
)
