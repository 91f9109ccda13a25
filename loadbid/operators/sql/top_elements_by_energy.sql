WITH $bid_load_rows,
t AS (SELECT zone, element, SUM(mwh) AS total_mwh FROM element_load GROUP BY ALL)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_mwh DESC, zone COLLATE C, element COLLATE C) AS INTEGER) AS rank_no,
        zone, element, total_mwh
    FROM t
) WHERE rank_no <= 20
