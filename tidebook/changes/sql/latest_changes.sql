-- The latest change of each edited record.
SELECT DISTINCT ON (regulation_id) *
FROM regulation_changes
ORDER BY regulation_id, changed_at DESC, change_id DESC
