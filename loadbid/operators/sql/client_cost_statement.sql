WITH $bid_load_rows,
$valid_prices,
k AS (
    SELECT bid_date, zone, element, hour, AVG(CAST(bid_mwh AS DOUBLE)) AS bid
    FROM (SELECT DISTINCT * FROM bid_history) GROUP BY ALL
),
p AS (
    SELECT zone, price_date AS bid_date, hour, AVG(price) FILTER (market = 'mda') AS da, AVG(price) FILTER (market = 'mtr') AS rt
    FROM valid_prices GROUP BY ALL
),
a AS (
    SELECT k.*, da, rt, COALESCE(mwh, 0) AS actual FROM k JOIN p USING (bid_date, zone, hour)
    LEFT JOIN element_load e ON e.zone = k.zone AND e.element = k.element AND e.read_date = k.bid_date AND e.hour = k.hour
    WHERE da IS NOT NULL AND rt IS NOT NULL
),
c AS (SELECT zone, element, client, read_date AS bid_date, hour, SUM(kwh) / 1000.0 AS mwh FROM bid_load_rows GROUP BY ALL),
parts AS (
    SELECT bid_date, client, mwh, (bid * da + (actual - bid) * rt) * mwh / actual AS cost
    FROM a JOIN c USING (bid_date, zone, element, hour) WHERE actual <> 0
    UNION ALL
    SELECT bid_date, NULL, 0, bid * da - bid * rt FROM a WHERE actual = 0
)
SELECT bid_date, client, COUNT(*) AS n_hours, SUM(mwh) AS mwh, SUM(cost) AS cost FROM parts GROUP BY ALL
