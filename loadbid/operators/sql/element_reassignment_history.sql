WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY client_id, valid_from ORDER BY element NULLS LAST, zone NULLS LAST) AS place
    FROM registry_snapshots
),
pairs AS (
    SELECT client_id, valid_from, COUNT(*) > 1 AS conflicting
    FROM (SELECT DISTINCT client_id, valid_from, element, zone FROM registry_snapshots) GROUP BY ALL
),
days AS (SELECT client_id, valid_from, element, zone, conflicting FROM ranked JOIN pairs USING (client_id, valid_from) WHERE place = 1),
moves AS (
    SELECT *, CASE WHEN row_number() OVER w > 1 AND element IS NOT DISTINCT FROM lag(element) OVER w
        AND zone IS NOT DISTINCT FROM lag(zone) OVER w THEN 0 ELSE 1 END AS moved
    FROM days WINDOW w AS (PARTITION BY client_id ORDER BY valid_from)
),
spells AS (SELECT *, SUM(moved) OVER (PARTITION BY client_id ORDER BY valid_from) AS spell_no FROM moves),
s AS (
    SELECT client_id, CAST(spell_no AS INTEGER) AS spell_no, element, zone, MIN(valid_from) AS valid_from, COUNT(*) AS n_snapshots,
        bool_or(conflicting) AS conflicting
    FROM spells GROUP BY ALL
)
SELECT client_id, spell_no, element, zone, valid_from,
    lead(valid_from) OVER (PARTITION BY client_id ORDER BY spell_no) - 1 AS valid_to, n_snapshots, conflicting
FROM s
