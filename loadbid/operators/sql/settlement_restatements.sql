WITH $bid_load_rows,
k AS (
    SELECT bid_date, zone, element, hour, AVG(CAST(bid_mwh AS DOUBLE)) AS bid
    FROM (SELECT DISTINCT * FROM bid_history) GROUP BY ALL
),
s AS (SELECT unnest([3, 7, 21]) AS days_after),
l AS (
    SELECT days_after, zone, element, read_date AS bid_date, hour, SUM(kwh) / 1000.0 AS mwh
    FROM bid_load_rows, s WHERE loaded_at < read_date + days_after * INTERVAL 1 DAY GROUP BY ALL
),
p AS (
    SELECT days_after, zone, price_date AS bid_date, hour_ending - 1 AS hour,
        arg_max(price, (published_at, price)) FILTER (market = 'mda') AS da,
        arg_max(price, (published_at, price)) FILTER (market = 'mtr') AS rt
    FROM price_feed, s
    WHERE market IN ('mda', 'mtr') AND hour_ending BETWEEN 1 AND 24 AND price IS NOT NULL AND NOT isnan(price)
      AND published_at < price_date + days_after * INTERVAL 1 DAY
    GROUP BY ALL
),
c AS (
    SELECT bid_date, zone, days_after, COALESCE(mwh, 0) AS actual, bid * da + (COALESCE(mwh, 0) - bid) * rt AS cost
    FROM (SELECT * FROM k, s) LEFT JOIN l USING (days_after, bid_date, zone, element, hour)
    LEFT JOIN p USING (days_after, bid_date, zone, hour)
),
t AS (
    SELECT bid_date, zone, days_after, COUNT(cost) AS n_hours, COALESCE(SUM(actual) FILTER (cost IS NOT NULL), 0) AS actual_mwh,
        COALESCE(SUM(cost), 0) AS cost
    FROM c GROUP BY ALL
)
SELECT *, lag(cost) OVER (PARTITION BY bid_date, zone ORDER BY days_after) AS prev_cost FROM t
