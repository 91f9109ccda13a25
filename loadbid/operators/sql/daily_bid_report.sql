WITH $bids,
z AS (
    SELECT bid_date, zone,
        round_even(SUM(baseline_mwh) * 1000.0, 0) / 1000.0 AS baseline_mwh,
        round_even(SUM(bid_mwh) * 1000.0, 0) / 1000.0 AS bid_mwh
    FROM bids GROUP BY bid_date, zone
)
SELECT bid_date, zone, baseline_mwh, bid_mwh,
    round_even(SUM(bid_mwh) OVER (PARTITION BY bid_date) * 100.0, 0) / 100.0 AS total_mwh
FROM z
