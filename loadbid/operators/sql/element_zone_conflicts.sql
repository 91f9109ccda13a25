WITH r AS (SELECT * FROM meter_registry WHERE element IS NOT NULL AND zone IS NOT NULL),
z AS (SELECT element, zone, COUNT(DISTINCT client_id) AS points FROM r GROUP BY ALL),
e AS (
    SELECT element, list_sort(list(zone)) AS zones, COUNT(*) AS n_zones,
        arg_min(zone, (-points, zone)) AS main_zone
    FROM z GROUP BY element HAVING COUNT(*) >= 2
)
SELECT e.element, zones, n_zones, p.n_points, main_zone
FROM e JOIN (SELECT element, COUNT(DISTINCT client_id) AS n_points FROM r GROUP BY element) p USING (element)
