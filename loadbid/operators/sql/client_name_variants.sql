WITH n AS (
    SELECT client, regexp_replace(trim(upper(strip_accents(client))), '\s+', ' ', 'g') AS normalized
    FROM meter_registry WHERE client IS NOT NULL
)
SELECT normalized, list_sort(list_distinct(list(client))) AS variants, COUNT(*) AS n_rows
FROM n GROUP BY normalized HAVING COUNT(DISTINCT client) >= 2
