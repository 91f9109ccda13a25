WITH $bids,
early_load AS (
    SELECT zone, element, read_date, hour, SUM(kwh) / 1000.0 AS mwh FROM bid_load_rows
    WHERE loaded_at <= TIMESTAMP '$cutoff' GROUP BY ALL
),
early AS (
    SELECT zone, element, hour, AVG(mwh) AS baseline FROM early_load
    WHERE read_date IN (DATE '$bid_date' - INTERVAL 7 DAY, DATE '$bid_date' - INTERVAL 14 DAY) GROUP BY ALL
)
SELECT b.bid_date, b.zone, b.element, b.hour, b.baseline_mwh, b.bid_mwh,
    e.baseline * CASE WHEN p.spread <= -0.3 THEN 1.2e0 WHEN p.spread >= 0.3 THEN 0.6e0 ELSE 0.9e0 END AS first_bid_mwh
FROM bids b JOIN priced p ON p.zone = b.zone AND p.element = b.element AND p.hour = b.hour
LEFT JOIN early e ON e.zone = b.zone AND e.element = b.element AND e.hour = b.hour
