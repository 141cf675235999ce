-- uses: export_without_blanks
WITH rules AS (
    SELECT * EXCLUDE (regulation_id, notes), list(regulation_id) AS ids
    FROM export_without_blanks
    GROUP BY ALL
)
SELECT DISTINCT *
FROM (SELECT unnest(ids) AS regulation_id, list_min(ids) AS first_id FROM rules)
WHERE regulation_id <> first_id
