WITH $bid_load_rows,
$valid_prices,
k AS (
    SELECT bid_date, zone, element, hour, AVG(CAST(bid_mwh AS DOUBLE)) AS bid_mwh
    FROM (SELECT DISTINCT * FROM bid_history) GROUP BY ALL
),
p AS (SELECT zone, price_date, hour, AVG(price) AS rt_price FROM valid_prices WHERE market = 'mtr' GROUP BY ALL),
j AS (
    SELECT k.*, COALESCE(e.mwh, 0) AS actual_mwh, p.rt_price FROM k
    LEFT JOIN element_load e ON e.zone = k.zone AND e.element = k.element AND e.read_date = k.bid_date AND e.hour = k.hour
    LEFT JOIN p ON p.zone = k.zone AND p.price_date = k.bid_date AND p.hour = k.hour
)
SELECT bid_date, zone, element, hour, bid_mwh, actual_mwh, actual_mwh - bid_mwh AS deviation_mwh, rt_price,
    (actual_mwh - bid_mwh) * rt_price AS imbalance_value
FROM j
