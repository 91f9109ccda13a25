WITH $valid_prices,
k AS (
    SELECT bid_date, zone, element, hour, AVG(CAST(bid_mwh AS DOUBLE)) AS bid
    FROM (SELECT DISTINCT * FROM bid_history) GROUP BY ALL
),
p AS (SELECT zone, price_date, hour, AVG(price) AS price FROM valid_prices WHERE market = 'mda' GROUP BY ALL),
j AS (SELECT k.*, p.price FROM k LEFT JOIN p ON p.zone = k.zone AND p.price_date = k.bid_date AND p.hour = k.hour)
SELECT bid_date, zone, element, SUM(bid) AS bid_mwh, SUM(bid * price) AS cost,
    COUNT(CASE WHEN price IS NULL THEN 1 END) AS n_unpriced
FROM j GROUP BY ALL
