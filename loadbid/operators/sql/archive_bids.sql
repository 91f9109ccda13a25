WITH $bids
SELECT * FROM bid_history
UNION ALL
SELECT bid_date, zone, element, weekday, hour, CAST(baseline_mwh AS FLOAT), CAST(bid_mwh AS FLOAT) FROM bids
