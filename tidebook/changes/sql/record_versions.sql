WITH numbered AS (
    SELECT
        *,
        count(*) FILTER (op <> 'DELETE') OVER in_order::INT AS version_no,
        changed_at AS held_from,
        lead(changed_at) OVER in_order AS held_until
    FROM (SELECT DISTINCT * FROM regulation_changes)
    WINDOW in_order AS (PARTITION BY regulation_id ORDER BY changed_at, change_id)
)
SELECT * EXCLUDE (op, changed_at, received_at) FROM numbered WHERE op <> 'DELETE'
UNION ALL BY NAME
SELECT
    *,
    0 AS version_no,
    (SELECT min(changed_at) FROM regulation_changes AS c WHERE c.regulation_id = r.regulation_id)
        AS held_until
FROM regulations AS r
