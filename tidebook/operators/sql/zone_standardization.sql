-- uses: record_cleaning, resolve_zone_names
SELECT regulation_id, fmp, r.zone, zone_use
FROM record_cleaning AS r
LEFT JOIN resolve_zone_names AS z ON z.zone IS NOT DISTINCT FROM r.zone
