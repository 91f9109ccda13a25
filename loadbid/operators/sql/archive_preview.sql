WITH $bids,
h AS (
    SELECT bid_date, zone, element, weekday, hour, CAST(baseline_mwh AS FLOAT) AS baseline_mwh,
        CAST(bid_mwh AS FLOAT) AS bid_mwh
    FROM bids
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY zone COLLATE C, element COLLATE C, hour) AS INTEGER) AS row_no, *
    FROM h
) WHERE row_no <= 30
