WITH $bid_load_rows,
$valid_prices,
days AS (SELECT CAST(unnest(generate_series(DATE '$first_day', DATE '$bid_date', INTERVAL 1 DAY)) AS DATE) AS bid_date),
forecast AS (
    SELECT d.bid_date, e.zone, e.element, CAST(isodow(d.bid_date) - 1 AS INTEGER) AS weekday, e.hour,
        AVG(e.mwh) AS baseline_mwh
    FROM days d JOIN element_load e
      ON e.read_date IN (d.bid_date - INTERVAL 7 DAY, d.bid_date - INTERVAL 14 DAY)
    GROUP BY ALL
),
profile AS (
    SELECT d.bid_date, p.zone, p.hour,
        AVG(CASE WHEN p.market = 'mda' THEN p.price END) AS da,
        AVG(CASE WHEN p.market = 'mtr' THEN p.price END) AS rt
    FROM days d JOIN valid_prices p
      ON p.price_date IN (d.bid_date - INTERVAL 7 DAY, d.bid_date - INTERVAL 14 DAY)
    WHERE p.zone IN (SELECT zone FROM meter_registry WHERE zone IS NOT NULL)
    GROUP BY ALL
),
priced AS (
    SELECT f.*, CASE
        WHEN p.rt IS NULL THEN NULL
        WHEN p.rt = 0 THEN CASE WHEN p.da > 0 THEN 'Infinity'::DOUBLE WHEN p.da < 0 THEN '-Infinity'::DOUBLE END
        WHEN p.da IS NULL THEN 0.0
        ELSE p.da / p.rt - 1 END AS spread
    FROM forecast f LEFT JOIN profile p ON f.bid_date = p.bid_date AND f.zone = p.zone AND f.hour = p.hour
)
SELECT zone, element, weekday, hour, baseline_mwh, bid_date,
    baseline_mwh * CASE WHEN spread <= -0.3 THEN 1.2e0 WHEN spread >= 0.3 THEN 0.6e0 ELSE 0.9e0 END AS bid_mwh
FROM priced
