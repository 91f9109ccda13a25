WITH k AS (
    SELECT bid_date, zone, element, hour, AVG(CAST(bid_mwh AS DOUBLE)) AS bid_mwh
    FROM (SELECT DISTINCT * FROM bid_history) GROUP BY ALL
)
SELECT bid_date, zone, element, hour, bid_mwh,
    lag(bid_date) OVER w AS prev_date, lag(bid_mwh) OVER w AS prev_bid_mwh,
    bid_mwh - lag(bid_mwh) OVER w AS change_mwh
FROM k WINDOW w AS (PARTITION BY zone, element, hour ORDER BY bid_date)
