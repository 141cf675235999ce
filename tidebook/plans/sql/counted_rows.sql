-- One row per sector of each record that names a species.
-- uses: classified_records
SELECT *, unnest(sectors) AS sector_use
FROM classified_records
WHERE coalesce(common_name, species_aggregate, species_group) IS NOT NULL
