WITH RECURSIVE successors AS (
    SELECT zone, min(new_zone_name) AS successor
    FROM zone_names
    WHERE new_zone_name NOT IN ('', zone)
    GROUP BY zone
),
walks AS (
    SELECT DISTINCT zone, zone AS reached, [zone] AS visited FROM zone_names WHERE zone <> ''
    UNION ALL
    SELECT walks.zone, successor, list_append(visited, successor)
    FROM walks JOIN successors ON successors.zone = reached
    WHERE NOT list_contains(visited, successor)
),
furthest AS (
    SELECT DISTINCT ON (zone) *, reached IN (SELECT zone FROM successors) AS never_ends
    FROM walks
    ORDER BY zone, len(visited) DESC
)
SELECT
    zone,
    if(never_ends, NULL, reached) AS final_zone,
    if(never_ends, NULL, len(visited) - 1)::INT AS hops,
    never_ends
FROM furthest
