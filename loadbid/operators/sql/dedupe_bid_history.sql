SELECT bid_date, zone, element, hour, MIN(weekday) AS weekday,
    AVG(CAST(baseline_mwh AS DOUBLE)) AS baseline_mwh, AVG(CAST(bid_mwh AS DOUBLE)) AS bid_mwh,
    COUNT(*) AS n_versions, COUNT(*) > 1 AS conflicting
FROM (SELECT DISTINCT * FROM bid_history) GROUP BY bid_date, zone, element, hour
