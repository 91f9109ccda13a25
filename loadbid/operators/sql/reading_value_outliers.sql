WITH v AS (SELECT * FROM meter_readings WHERE kwh IS NOT NULL),
r AS (
    SELECT client_id, kwh, row_number() OVER (PARTITION BY client_id ORDER BY kwh) AS pos,
        COUNT(*) OVER (PARTITION BY client_id) AS n
    FROM v
),
m AS (SELECT client_id, MAX(CASE WHEN pos = CAST(ceil(n / 2.0) AS BIGINT) THEN kwh END) AS median_kwh FROM r GROUP BY client_id)
SELECT v.client_id, v.read_date, v.read_time, v.kwh, v.loaded_at, m.median_kwh,
    CASE WHEN v.kwh < 0 THEN 'negative' ELSE 'high' END AS reason
FROM v JOIN m USING (client_id)
WHERE v.kwh < 0 OR (m.median_kwh > 0 AND v.kwh > 100 * m.median_kwh)
