$bid_load_rows,
$valid_prices,
forecast AS (
    SELECT zone, element, CAST(isodow(DATE '$bid_date') - 1 AS INTEGER) AS weekday, hour,
        AVG(mwh) AS baseline_mwh, DATE '$bid_date' AS bid_date
    FROM element_load
    WHERE read_date BETWEEN DATE '$bid_date' - INTERVAL 15 DAY AND DATE '$bid_date' - INTERVAL 1 DAY
      AND isodow(read_date) = isodow(DATE '$bid_date')
    GROUP BY zone, element, hour
),
profile AS (
    SELECT zone, hour,
        AVG(CASE WHEN market = 'mda' THEN price END) AS da,
        AVG(CASE WHEN market = 'mtr' THEN price END) AS rt
    FROM valid_prices
    WHERE price_date IN (DATE '$bid_date' - INTERVAL 7 DAY, DATE '$bid_date' - INTERVAL 14 DAY)
      AND zone IN (SELECT zone FROM meter_registry WHERE zone IS NOT NULL)
    GROUP BY zone, hour
),
priced AS (
    SELECT f.*, CASE
        WHEN p.rt IS NULL THEN NULL
        WHEN p.rt = 0 THEN CASE WHEN p.da > 0 THEN 'Infinity'::DOUBLE WHEN p.da < 0 THEN '-Infinity'::DOUBLE END
        WHEN p.da IS NULL THEN 0.0
        ELSE p.da / p.rt - 1 END AS spread
    FROM forecast f LEFT JOIN profile p ON f.zone = p.zone AND f.hour = p.hour
),
bids AS (
    SELECT zone, element, weekday, hour, baseline_mwh, bid_date,
    baseline_mwh * CASE WHEN spread <= -0.3 THEN 1.2e0 WHEN spread >= 0.3 THEN 0.6e0 ELSE 0.9e0 END AS bid_mwh
FROM priced
)
