WITH k AS (
    SELECT bid_date, zone, element, hour,
        AVG(CAST(baseline_mwh AS DOUBLE)) AS baseline_mwh, AVG(CAST(bid_mwh AS DOUBLE)) AS bid_mwh
    FROM (SELECT DISTINCT * FROM bid_history) GROUP BY ALL
),
t AS (
    SELECT bid_date, zone, SUM(baseline_mwh) AS baseline_mwh, SUM(bid_mwh) AS bid_mwh,
        COUNT(DISTINCT element) AS n_elements, COUNT(*) AS n_keys
    FROM k GROUP BY ALL
),
r AS (SELECT bid_date, zone, COUNT(*) AS n_raw FROM bid_history GROUP BY ALL)
SELECT t.*, r.n_raw FROM t JOIN r USING (bid_date, zone)
