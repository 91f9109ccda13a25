SELECT * FROM (
    SELECT *, CASE WHEN CAST(baseline_mwh AS DOUBLE) <> 0
        THEN CAST(bid_mwh AS DOUBLE) / CAST(baseline_mwh AS DOUBLE) END AS ratio
    FROM (SELECT DISTINCT * FROM bid_history)
) WHERE NOT COALESCE(
    (baseline_mwh = 0 AND bid_mwh = 0)
    OR abs(ratio - 0.6) <= 1e-6 * 0.6 OR abs(ratio - 0.9) <= 1e-6 * 0.9 OR abs(ratio - 1.2) <= 1e-6 * 1.2, false)
