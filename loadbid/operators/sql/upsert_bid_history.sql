WITH $bids
SELECT * FROM bid_history h
WHERE NOT EXISTS (
    SELECT 1 FROM bids b
    WHERE b.bid_date = h.bid_date AND b.zone = h.zone AND b.element = h.element AND b.hour = h.hour
)
UNION ALL
SELECT bid_date, zone, element, weekday, hour, CAST(baseline_mwh AS FLOAT), CAST(bid_mwh AS FLOAT) FROM bids
