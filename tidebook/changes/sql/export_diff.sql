-- uses: latest_changes, export_cells
WITH new_cells AS (
    SELECT *
    FROM (
        SELECT regulation_id, coalesce(COLUMNS(* EXCLUDE regulation_id)::VARCHAR, '')
        FROM latest_changes
    ) UNPIVOT (new_text FOR column_name IN (COLUMNS(* EXCLUDE regulation_id)))
),
exported AS (
    SELECT
        regulation_id,
        string_agg(DISTINCT column_name, ',' ORDER BY column_name) FILTER (text <> new_text)
            AS differing
    FROM export_cells JOIN new_cells USING (regulation_id, column_name)
    GROUP BY regulation_id
)
SELECT regulation_id, 'added' AS kind, NULL::VARCHAR AS changed_columns, change_id
FROM latest_changes ANTI JOIN exported USING (regulation_id)
WHERE op <> 'DELETE'
UNION ALL
SELECT regulation_id, 'removed', NULL, change_id
FROM latest_changes JOIN exported USING (regulation_id)
WHERE op = 'DELETE'
UNION ALL
SELECT regulation_id, 'changed', differing, change_id
FROM latest_changes JOIN exported USING (regulation_id)
WHERE op <> 'DELETE' AND differing IS NOT NULL
