WITH c AS (
    SELECT price_date, COUNT(*) AS n_rows,
        COUNT(CASE WHEN market IS NULL OR market NOT IN ('mda', 'mtr') THEN 1 END) AS bad_market,
        COUNT(CASE WHEN hour_ending IS NULL OR hour_ending NOT BETWEEN 1 AND 24 THEN 1 END) AS bad_hour,
        COUNT(CASE WHEN price IS NULL THEN 1 END) AS null_price,
        COUNT(CASE WHEN isnan(price) THEN 1 END) AS nan_price
    FROM zonal_prices GROUP BY price_date
),
d AS (
    SELECT price_date, COUNT(*) AS n_distinct
    FROM (SELECT DISTINCT zone, price_date, hour_ending, market, price FROM zonal_prices) GROUP BY price_date
),
k AS (
    SELECT price_date, COUNT(*) AS conflicts FROM (
        SELECT price_date, zone, hour_ending, market FROM zonal_prices
        WHERE price IS NOT NULL AND NOT isnan(price)
        GROUP BY ALL HAVING COUNT(DISTINCT price) >= 2
    ) GROUP BY price_date
)
SELECT c.price_date, n_rows, bad_market, bad_hour, null_price, nan_price, n_rows - n_distinct AS repeats,
    COALESCE(conflicts, 0) AS conflicts
FROM c JOIN d ON c.price_date IS NOT DISTINCT FROM d.price_date
LEFT JOIN k ON c.price_date IS NOT DISTINCT FROM k.price_date
