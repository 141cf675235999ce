-- uses: dated_records, resolve_zone_names
WITH by_sector AS (SELECT *, unnest(sectors) AS sector_use FROM dated_records),
by_species AS (
    SELECT
        *,
        unnest(['COMMON_NAME', 'SPECIES_AGGREGATE', 'SPECIES_GROUP']) AS spp_type,
        unnest([common_name, species_aggregate, species_group]) AS spp_name
    FROM by_sector
)
SELECT
    r.* EXCLUDE (
        sectors, starts_late, ends_early, stated_start, stated_end, states_start, states_end,
        composed_start, composed_end, clamped_start, capped_end
    ) RENAME (
        common_name AS o_common_name,
        species_aggregate AS o_species_aggregate,
        species_group AS o_species_group
    ),
    detailed,
    zone_use
FROM by_species AS r
LEFT JOIN management_types AS t ON t.management_type = r.management_type
LEFT JOIN resolve_zone_names AS z ON z.zone IS NOT DISTINCT FROM r.zone
WHERE spp_name IS NOT NULL
