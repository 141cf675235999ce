-- uses: export_without_blanks
WITH identified AS (FROM export_without_blanks WHERE regulation_id IS NOT NULL),
sets AS (FROM identified UNPIVOT (name FOR kind IN (species_aggregate, species_group))),
members AS (SELECT DISTINCT fmp, kind, name, common_name FROM sets WHERE common_name IS NOT NULL),
reached AS (
    SELECT fmp, common_name, management_category, regulation_id, true AS directly
    FROM identified
    WHERE common_name IS NOT NULL
    UNION ALL
    SELECT r.fmp, m.common_name, management_category, regulation_id, false
    FROM sets AS r
    JOIN members AS m ON m.fmp IS NOT DISTINCT FROM r.fmp AND m.kind = r.kind AND m.name = r.name
    WHERE r.common_name IS NULL
)
SELECT
    fmp, common_name, management_category,
    count(DISTINCT regulation_id) FILTER (directly) AS n_direct,
    count(DISTINCT regulation_id) AS n_total,
    n_total - n_direct AS n_inherited
FROM reached
GROUP BY fmp, common_name, management_category
