-- Repairs the garbled characters that zone names are known to have, rather than any garbled text.
-- uses: history_build
WITH repaired AS (
    SELECT DISTINCT
        zone_use.replace('Â°', '°').replace('â€“', '–').replace('Ã”', 'Ô').replace('Ã‰', 'É')
            .rtrim(' ') AS zone_use,
        zone_class
    FROM zone_classes
),
classed AS (
    SELECT fmp, regulation_id, zone_use, coalesce(zone_class, 'UNCLASSED') AS zone_class
    FROM history_build LEFT JOIN repaired USING (zone_use)
)
SELECT
    fmp, zone_class,
    count(DISTINCT [regulation_id]) AS nrecs,
    count(DISTINCT zone_use) AS n_zones,
    nrecs / sum(nrecs) OVER (PARTITION BY fmp) AS perc
FROM classed
GROUP BY fmp, zone_class
