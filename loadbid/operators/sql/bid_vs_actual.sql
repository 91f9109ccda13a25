WITH $bid_load_rows,
k AS (
    SELECT bid_date, zone, element, hour, AVG(CAST(bid_mwh AS DOUBLE)) AS bid
    FROM (SELECT DISTINCT * FROM bid_history) GROUP BY ALL
),
j AS (
    SELECT k.*, COALESCE(e.mwh, 0) AS actual FROM k LEFT JOIN element_load e
    ON e.zone = k.zone AND e.element = k.element AND e.read_date = k.bid_date AND e.hour = k.hour
)
SELECT bid_date, zone, element, COUNT(*) AS n_hours, SUM(bid) AS bid_mwh, SUM(actual) AS actual_mwh,
    SUM(abs(actual - bid)) AS abs_error_mwh, SUM(actual) - SUM(bid) AS bias_mwh
FROM j GROUP BY ALL
