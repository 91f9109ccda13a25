SELECT g.zone, g.element, g.client, g.meter, r.read_date, r.read_time, r.kwh
FROM meter_readings r JOIN meter_registry g ON r.client_id = g.client_id
WHERE r.read_date BETWEEN DATE '$bid_date' - INTERVAL 15 DAY AND DATE '$bid_date' - INTERVAL 1 DAY
  AND g.client IS NOT NULL AND g.client <> '$excluded'
