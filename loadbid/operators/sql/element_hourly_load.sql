WITH $bid_load_rows
SELECT zone, element, read_date, hour, mwh FROM element_load
