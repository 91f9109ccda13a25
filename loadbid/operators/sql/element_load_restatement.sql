WITH $bid_load_rows,
copies AS (
    SELECT DISTINCT ON (client_id, valid_from) * FROM registry_snapshots
    ORDER BY client_id, valid_from, element NULLS LAST, zone NULLS LAST, client NULLS LAST, meter NULLS LAST
),
dated AS (
    SELECT g.*, v.read_date, COALESCE(v.kwh, 0) * CASE WHEN g.client = '$lossy' THEN $loss_factor ELSE 1.0 END AS mine
    FROM valid_readings v ASOF JOIN copies g ON v.client_id = g.client_id AND v.read_date >= g.valid_from
),
a AS (
    SELECT zone, element, read_date, SUM(mine) / 1000.0 AS valid_mwh FROM dated
    WHERE client <> '$excluded' AND zone IS NOT NULL AND element IS NOT NULL AND meter IS NOT NULL GROUP BY ALL
),
b AS (SELECT zone, element, read_date, SUM(mwh) AS current_mwh FROM element_load GROUP BY ALL)
SELECT zone, element, read_date, valid_mwh, current_mwh FROM a FULL JOIN b USING (zone, element, read_date)
