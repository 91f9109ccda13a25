WITH v AS (
    SELECT *, row_number() OVER w AS version_no, lag(bid_mwh) OVER w AS before
    FROM (SELECT DISTINCT * FROM bid_journal)
    WINDOW w AS (PARTITION BY bid_date, zone, element, hour
        ORDER BY archived_at, run_id, archived_by NULLS FIRST, baseline_mwh NULLS FIRST, bid_mwh NULLS FIRST)
)
SELECT bid_date, zone, element, hour, version_no, run_id, archived_at, archived_by,
    CAST(baseline_mwh AS DOUBLE) AS baseline_mwh, CAST(bid_mwh AS DOUBLE) AS bid_mwh, CAST(before AS DOUBLE) AS prev_bid_mwh,
    CAST(bid_mwh AS DOUBLE) - CAST(before AS DOUBLE) AS change_mwh, version_no > 1 AND bid_mwh IS DISTINCT FROM before AS changed
FROM v
