WITH $bid_load_rows,
$valid_prices,
days AS (SELECT CAST(unnest(generate_series(DATE '$first_day', DATE '$last_day', INTERVAL 1 DAY)) AS DATE) AS bid_date),
forecast AS (
    SELECT d.bid_date, e.zone, e.element, e.hour, AVG(e.mwh) AS baseline
    FROM days d JOIN element_load e ON e.read_date IN (d.bid_date - INTERVAL 7 DAY, d.bid_date - INTERVAL 14 DAY) GROUP BY ALL
),
profile AS (
    SELECT d.bid_date, p.zone, p.hour, AVG(p.price) FILTER (market = 'mda') AS da, AVG(p.price) FILTER (market = 'mtr') AS rt
    FROM days d JOIN valid_prices p ON p.price_date IN (d.bid_date - INTERVAL 7 DAY, d.bid_date - INTERVAL 14 DAY) GROUP BY ALL
),
signal AS (
    SELECT bid_date, zone, hour, CASE
        WHEN rt IS NULL THEN NULL
        WHEN rt = 0 THEN CASE WHEN da > 0 THEN 'Infinity'::DOUBLE WHEN da < 0 THEN '-Infinity'::DOUBLE END
        WHEN da IS NULL THEN 0.0 ELSE da / rt - 1 END AS spread
    FROM profile
),
paid AS (
    SELECT price_date AS bid_date, zone, hour, AVG(price) FILTER (market = 'mda') AS da, AVG(price) FILTER (market = 'mtr') AS rt
    FROM valid_prices GROUP BY ALL
),
facts AS (
    SELECT f.*, s.spread, p.da, p.rt, COALESCE(e.mwh, 0) AS actual FROM forecast f
    JOIN paid p ON p.bid_date = f.bid_date AND p.zone = f.zone AND p.hour = f.hour AND p.da IS NOT NULL AND p.rt IS NOT NULL
    LEFT JOIN signal s ON s.bid_date = f.bid_date AND s.zone = f.zone AND s.hour = f.hour
    LEFT JOIN element_load e ON e.read_date = f.bid_date AND e.zone = f.zone AND e.element = f.element AND e.hour = f.hour
),
tries AS (
    SELECT * FROM (SELECT unnest([0.1e0, 0.2e0, 0.3e0, 0.4e0, 0.5e0]) AS threshold),
        (SELECT unnest([1.0e0, 1.1e0, 1.2e0, 1.3e0]) AS cheap_factor),
        (SELECT unnest([0.6e0, 0.7e0, 0.8e0, 0.9e0, 1.0e0]) AS dear_factor), (SELECT unnest([0.8e0, 0.9e0, 1.0e0]) AS neutral_factor)
),
b AS (
    SELECT *, baseline * CASE WHEN spread <= -threshold THEN cheap_factor WHEN spread >= threshold THEN dear_factor
        ELSE neutral_factor END AS bid
    FROM facts, tries
)
SELECT zone, threshold, cheap_factor, dear_factor, neutral_factor, COUNT(*) AS n_hours, SUM(bid) AS bid_mwh,
    SUM(actual) AS actual_mwh, SUM(bid * da + (actual - bid) * rt) AS cost
FROM b GROUP BY ALL
