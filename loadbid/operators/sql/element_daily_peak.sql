WITH $bid_load_rows
SELECT zone, element, read_date,
    CAST(arg_max(hour, (mwh, -hour)) AS INTEGER) AS peak_hour,
    MAX(mwh) AS peak_mwh, SUM(mwh) AS daily_mwh, COUNT(*) AS n_hours
FROM element_load GROUP BY ALL
