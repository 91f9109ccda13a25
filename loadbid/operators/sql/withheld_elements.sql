WITH $bids
SELECT bid_date, zone, element, COUNT(*) AS n_steps, MAX(hour) AS last_hour, SUM(bid_mwh) AS bid_mwh
FROM bids GROUP BY ALL HAVING NOT bool_or(hour = 23)
