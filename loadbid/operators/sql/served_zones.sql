SELECT zone, COUNT(DISTINCT client_id) AS n_points, COUNT(DISTINCT element) AS n_elements,
    zone IN (SELECT zone FROM zonal_prices WHERE zone IS NOT NULL) AS priced
FROM meter_registry WHERE zone IS NOT NULL GROUP BY zone
