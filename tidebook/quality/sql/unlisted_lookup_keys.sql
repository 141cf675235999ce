-- uses: export_without_blanks
WITH unlisted AS (
    SELECT 'type' AS lookup, r.management_type AS lookup_key, regulation_id
    FROM export_without_blanks AS r
    ANTI JOIN management_types AS t ON t.management_type IS NOT DISTINCT FROM r.management_type
    UNION ALL
    SELECT 'zone', r.zone, regulation_id
    FROM export_without_blanks AS r
    ANTI JOIN zone_names AS z ON z.zone IS NOT DISTINCT FROM r.zone
)
SELECT
    lookup, lookup_key,
    count(*) AS n_rows,
    count(DISTINCT regulation_id) AS n_regulations,
    min(regulation_id) AS first_id
FROM unlisted
GROUP BY ALL
