WITH i AS (
    SELECT client_id, COUNT(*) AS id_rows FROM meter_registry GROUP BY client_id
),
d AS (
    SELECT client_id, COUNT(*) AS n_distinct FROM (SELECT DISTINCT * FROM meter_registry) GROUP BY client_id
)
SELECT r.*, i.id_rows, d.n_distinct > 1 AS conflicting,
    r.zone IS NOT NULL AND r.element IS NOT NULL AND r.client IS NOT NULL AND r.meter IS NOT NULL AS usable
FROM meter_registry r JOIN i USING (client_id) JOIN d USING (client_id)
