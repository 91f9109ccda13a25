WITH $valid_prices,
d AS (
    SELECT zone, price_date, hour,
        AVG(CASE WHEN market = 'mda' THEN price END) AS da,
        AVG(CASE WHEN market = 'mtr' THEN price END) AS rt
    FROM valid_prices GROUP BY ALL
),
s AS (
    SELECT *, CASE
        WHEN rt IS NULL THEN NULL
        WHEN rt = 0 THEN CASE WHEN da > 0 THEN 'Infinity'::DOUBLE WHEN da < 0 THEN '-Infinity'::DOUBLE END
        WHEN da IS NULL THEN 0.0
        ELSE da / rt - 1 END AS spread
    FROM d
)
SELECT zone, price_date,
    COUNT(CASE WHEN spread <= -0.3 THEN 1 END) AS n_cheap,
    COUNT(CASE WHEN spread >= 0.3 THEN 1 END) AS n_dear,
    COUNT(CASE WHEN NOT COALESCE(spread <= -0.3 OR spread >= 0.3, false) THEN 1 END) AS n_neutral,
    COUNT(*) AS n_hours
FROM s GROUP BY ALL
