WITH $valid_readings,
t AS (
    SELECT client_id, CAST(read_date AS TIMESTAMP) + to_hours(hh % 24) + to_minutes(mm) + to_seconds(ss) AS read_ts
    FROM valid_readings
),
g AS (
    SELECT client_id, read_ts,
        CASE WHEN lag(read_ts) OVER w IS NULL
              OR epoch_us(read_ts) - epoch_us(lag(read_ts) OVER w) > CAST(3 AS BIGINT) * 3600 * 1000000 THEN 1 ELSE 0 END AS new_session
    FROM t WINDOW w AS (PARTITION BY client_id ORDER BY read_ts)
),
s AS (
    SELECT client_id, read_ts,
        SUM(new_session) OVER (PARTITION BY client_id ORDER BY read_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM g
),
sessions AS (
    SELECT client_id, session, MIN(read_ts) AS session_start, MAX(read_ts) AS session_end, COUNT(*) AS n_rows
    FROM s GROUP BY client_id, session
)
SELECT client_id, session_start, session_end, n_rows,
    (epoch_us(session_start) - epoch_us(lag(session_end) OVER (PARTITION BY client_id ORDER BY session_start))) / 3.6e9
        AS gap_before_hours
FROM sessions
