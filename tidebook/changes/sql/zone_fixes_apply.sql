-- uses: winning_fixes
SELECT r.* REPLACE (coalesce(f.zone, r.zone) AS zone), r.zone AS exported_zone, fix_id
FROM regulations AS r
LEFT JOIN winning_fixes AS f ON f.regulation_id = r.regulation_id
