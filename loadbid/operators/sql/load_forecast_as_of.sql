WITH $valid_readings,
arrived AS (SELECT * FROM valid_readings WHERE loaded_at <= TIMESTAMP '$cutoff'),
rows AS (
    SELECT g.zone, g.element, v.read_date, v.hour,
        COALESCE(v.kwh, 0) * CASE WHEN g.client = '$lossy' THEN $loss_factor ELSE 1.0 END AS kwh
    FROM arrived v JOIN meter_registry g ON v.client_id = g.client_id
    WHERE g.client IS NOT NULL AND g.client <> '$excluded'
      AND g.zone IS NOT NULL AND g.element IS NOT NULL AND g.meter IS NOT NULL
),
el AS (SELECT zone, element, read_date, hour, SUM(kwh) / 1000.0 AS mwh FROM rows GROUP BY ALL)
SELECT zone, element, CAST(isodow(DATE '$bid_date') - 1 AS INTEGER) AS weekday, hour,
    AVG(mwh) AS baseline_mwh, DATE '$bid_date' AS bid_date, COUNT(*) AS n_days
FROM el
WHERE read_date BETWEEN DATE '$bid_date' - INTERVAL 15 DAY AND DATE '$bid_date' - INTERVAL 1 DAY
  AND isodow(read_date) = isodow(DATE '$bid_date')
GROUP BY zone, element, hour
