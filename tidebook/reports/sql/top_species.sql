-- uses: export_without_blanks
WITH named AS (
    SELECT *, count(DISTINCT regulation_id) OVER (PARTITION BY fmp) AS n_in_plan
    FROM export_without_blanks
    WHERE regulation_id IS NOT NULL AND common_name IS NOT NULL
)
SELECT
    fmp, common_name,
    count(DISTINCT regulation_id) AS n_regulations,
    count(DISTINCT regulation_id) FILTER (management_type = 'CLOSURE') AS n_closures,
    count(DISTINCT zone) AS n_zones,
    n_regulations / n_in_plan AS plan_share,
    row_number() OVER (PARTITION BY fmp ORDER BY n_regulations DESC, common_name)::INT AS place
FROM named
GROUP BY fmp, common_name, n_in_plan
QUALIFY place <= 10
