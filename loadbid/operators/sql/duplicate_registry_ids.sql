SELECT client_id, COUNT(*) AS n_rows,
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM meter_registry r2 WHERE r2.client_id = r.client_id)) AS n_distinct,
    list_sort(list_distinct(list(element))) AS elements,
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM meter_registry r2 WHERE r2.client_id = r.client_id)) > 1 AS conflicting
FROM meter_registry r GROUP BY client_id HAVING COUNT(*) >= 2
