-- uses: winning_fixes
SELECT
    f.fix_id,
    f.regulation_id,
    count(r.regulation_id) AS n_rows,
    CASE
        WHEN coalesce(f.zone, '') = '' THEN 'empty'
        WHEN n_rows = 0 THEN 'unknown_record'
        WHEN f.fix_id NOT IN (SELECT fix_id FROM winning_fixes) THEN 'superseded'
        WHEN bool_and(r.zone IS NOT DISTINCT FROM f.zone) THEN 'reflected'
        ELSE 'pending'
    END AS status
FROM zone_fixes AS f
LEFT JOIN regulations AS r ON r.regulation_id = f.regulation_id
GROUP BY f.fix_id, f.regulation_id, f.zone
