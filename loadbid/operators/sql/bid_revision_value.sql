WITH $valid_prices,
v AS (
    SELECT *, row_number() OVER w AS version_no, lag(bid_mwh) OVER w AS before
    FROM (SELECT DISTINCT * FROM bid_journal)
    WINDOW w AS (PARTITION BY bid_date, zone, element, hour
        ORDER BY archived_at, run_id, archived_by NULLS FIRST, baseline_mwh NULLS FIRST, bid_mwh NULLS FIRST)
),
p AS (
    SELECT zone, price_date AS bid_date, hour, AVG(price) FILTER (market = 'mda') - AVG(price) FILTER (market = 'mtr') AS gap
    FROM valid_prices GROUP BY ALL
),
r AS (
    SELECT lower(archived_by) AS archived_by, v.bid_date, gap,
        COALESCE(CAST(bid_mwh AS DOUBLE), 0) - COALESCE(CAST(before AS DOUBLE), 0) AS change
    FROM v LEFT JOIN p ON p.zone = v.zone AND p.bid_date = v.bid_date AND p.hour = v.hour
    WHERE version_no > 1 AND bid_mwh IS DISTINCT FROM before
)
SELECT archived_by, bid_date, COUNT(*) AS n_revisions, COALESCE(SUM(change) FILTER (change > 0), 0) AS raised_mwh,
    COALESCE(-SUM(change) FILTER (change < 0), 0) AS lowered_mwh, COALESCE(SUM(change * gap), 0) AS cost_change,
    COUNT(*) FILTER (gap IS NULL) AS n_unpriced
FROM r GROUP BY ALL
