-- uses: export_without_blanks, export_cells
WITH per_column AS (
    SELECT regulation_id, column_name, count(*) AS n_rows, count(DISTINCT text) > 1 AS differs
    FROM export_cells
    GROUP BY ALL
),
versions AS (
    SELECT regulation_id, count(*) AS n_versions
    FROM (SELECT DISTINCT * FROM export_without_blanks)
    GROUP BY ALL
)
SELECT
    regulation_id, n_rows, n_versions,
    coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (differs), '')
        AS differing_columns
FROM per_column JOIN versions USING (regulation_id)
WHERE n_rows > 1
GROUP BY ALL
