WITH last_version AS (
    SELECT *, TRUE AS journaled FROM bid_journal
    QUALIFY row_number() OVER (PARTITION BY bid_date, zone, element, hour ORDER BY archived_at DESC, run_id DESC,
        archived_by DESC NULLS LAST, baseline_mwh DESC NULLS LAST, bid_mwh DESC NULLS LAST) = 1
),
archived AS (
    SELECT bid_date, zone, element, hour, AVG(CAST(bid_mwh AS DOUBLE)) AS history_mwh
    FROM (SELECT DISTINCT * FROM bid_history) GROUP BY ALL
),
compared AS (
    SELECT h.bid_date, h.zone, h.element, h.hour, COUNT(*) AS n_rows, bool_or(h.bid_mwh <> v.bid_mwh) AS differs
    FROM bid_history h LEFT JOIN last_version v USING (bid_date, zone, element, hour) GROUP BY ALL
)
SELECT bid_date, zone, element, hour, CAST(v.bid_mwh AS DOUBLE) AS in_force_mwh, history_mwh, COALESCE(n_rows, 0) AS n_history_rows,
    CASE WHEN journaled IS NULL THEN 'unjournaled' WHEN v.bid_mwh IS NULL THEN 'withdrawn' WHEN n_rows IS NULL THEN 'missing'
        WHEN differs THEN 'wrong' WHEN n_rows > 1 THEN 'repeated' ELSE 'right' END AS status
FROM last_version v FULL JOIN (archived JOIN compared USING (bid_date, zone, element, hour)) USING (bid_date, zone, element, hour)
