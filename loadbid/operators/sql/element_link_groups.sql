WITH RECURSIVE
edges AS (SELECT DISTINCT client_id, element FROM meter_registry WHERE element IS NOT NULL),
pairs AS (SELECT DISTINCT a.element AS e1, b.element AS e2 FROM edges a JOIN edges b USING (client_id)),
reach(e, r) AS (
    SELECT e1, e2 FROM pairs
    UNION
    SELECT reach.e, pairs.e2 FROM reach JOIN pairs ON reach.r = pairs.e1
),
groups AS (SELECT e AS element, MIN(r COLLATE C) AS group_id FROM reach GROUP BY e),
sizes AS (SELECT group_id, COUNT(*) AS group_size FROM groups GROUP BY group_id),
shared AS (
    SELECT g.group_id, COUNT(DISTINCT p.client_id) AS n_shared_points
    FROM (SELECT client_id FROM edges GROUP BY client_id HAVING COUNT(*) >= 2) p
    JOIN edges x USING (client_id) JOIN groups g ON g.element = x.element
    GROUP BY g.group_id
)
SELECT g.element, g.group_id, s.group_size, COALESCE(h.n_shared_points, 0) AS n_shared_points
FROM groups g JOIN sizes s USING (group_id) LEFT JOIN shared h USING (group_id)
