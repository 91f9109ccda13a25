WITH $valid_readings,
$valid_prices,
loads AS (
    SELECT g.zone, g.element, v.read_date, v.hour, SUM(COALESCE(v.kwh, 0) * CASE g.client
        WHEN 'PANIFICADORA SOLVEGA' THEN 0.95 WHEN 'FRIGORIFICOS NEVALTO' THEN 0.97 ELSE 1.0 END) / 1000.0 AS mwh
    FROM valid_readings v JOIN meter_registry g USING (client_id)
    WHERE g.client <> 'CONSORCIO PARQUE TALVERIZ' AND g.zone IS NOT NULL AND g.element IS NOT NULL AND g.meter IS NOT NULL
    GROUP BY ALL
),
sundays AS (
    SELECT zone, element, hour, AVG(mwh) AS baseline FROM loads
    WHERE read_date IN (DATE '2026-11-01', DATE '2026-11-08', DATE '2026-11-15') GROUP BY ALL
),
profile AS (
    SELECT zone, hour, AVG(price) FILTER (market = 'mda') / AVG(price) FILTER (market = 'mtr') - 1 AS spread
    FROM valid_prices WHERE price_date IN (DATE '2026-11-02', DATE '2026-11-09') GROUP BY ALL
)
SELECT DATE '2026-11-16' AS bid_date, zone, element, 'P7304' AS participant, CAST(hour + 1 AS INTEGER) AS hora,
    baseline * CASE WHEN spread <= -0.3 THEN 1.2e0 WHEN spread >= 0.3 THEN 0.6e0 ELSE 0.9e0 END AS mwh
FROM sundays LEFT JOIN profile USING (zone, hour)
WHERE (zone, element) IN (SELECT (zone, element) FROM sundays WHERE hour = 23)
