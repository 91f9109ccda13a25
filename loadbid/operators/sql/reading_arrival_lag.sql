WITH l AS (
    SELECT read_date, (epoch_us(loaded_at) - epoch_us(CAST(read_date AS TIMESTAMP))) / 3.6e9 AS lag
    FROM meter_readings WHERE read_date IS NOT NULL
),
r AS (
    SELECT read_date, lag, row_number() OVER (PARTITION BY read_date ORDER BY lag) AS pos,
        COUNT(*) OVER (PARTITION BY read_date) AS n
    FROM l
)
SELECT read_date, ANY_VALUE(n) AS n_rows,
    MAX(CASE WHEN pos = CAST(ceil(n * 0.5) AS BIGINT) THEN lag END) AS p50_hours,
    MAX(CASE WHEN pos = CAST(ceil(n * 0.95) AS BIGINT) THEN lag END) AS p95_hours,
    MAX(lag) AS max_hours
FROM r GROUP BY read_date
