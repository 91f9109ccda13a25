$valid_readings,
bid_load_rows AS (
    SELECT g.zone, g.element, g.client, g.meter, v.client_id, v.read_date, v.hour, v.loaded_at,
        COALESCE(v.kwh, 0) * CASE WHEN g.client = '$lossy' THEN $loss_factor ELSE 1.0 END AS kwh
    FROM valid_readings v JOIN meter_registry g ON v.client_id = g.client_id
    WHERE g.client IS NOT NULL AND g.client <> '$excluded'
      AND g.zone IS NOT NULL AND g.element IS NOT NULL AND g.meter IS NOT NULL
),
element_load AS (
    SELECT zone, element, read_date, hour, SUM(kwh) / 1000.0 AS mwh
    FROM bid_load_rows GROUP BY zone, element, read_date, hour
)
