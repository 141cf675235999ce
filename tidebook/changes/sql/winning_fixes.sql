-- The latest ticket of each record among those that name a zone.
SELECT DISTINCT ON (regulation_id) *
FROM zone_fixes
WHERE zone <> ''
ORDER BY regulation_id, filed_at DESC, fix_id DESC
