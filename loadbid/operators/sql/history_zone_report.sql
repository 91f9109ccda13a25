WITH k AS (
    SELECT bid_date, zone, element, hour,
        AVG(CAST(baseline_mwh AS DOUBLE)) AS baseline_mwh, AVG(CAST(bid_mwh AS DOUBLE)) AS bid_mwh
    FROM (SELECT DISTINCT * FROM bid_history) GROUP BY ALL
),
z AS (
    SELECT bid_date, zone, round_even(SUM(baseline_mwh) * 1000.0, 0) / 1000.0 AS baseline_mwh,
        round_even(SUM(bid_mwh) * 1000.0, 0) / 1000.0 AS bid_mwh
    FROM k GROUP BY ALL
)
SELECT *, round_even(SUM(bid_mwh) OVER (PARTITION BY bid_date) * 100.0, 0) / 100.0 AS total_mwh FROM z
