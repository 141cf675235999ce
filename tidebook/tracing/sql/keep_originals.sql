-- uses: record_cleaning
SELECT
    regulation_id,
    common_name AS o_common_name,
    species_aggregate AS o_species_aggregate,
    species_group AS o_species_group
FROM record_cleaning
