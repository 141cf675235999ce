-- uses: export_without_blanks
SELECT
    regulation_id, fmp, upper(spp_type) AS spp_type, spp_name,
    o_common_name, o_species_aggregate, o_species_group
FROM (
    SELECT
        *,
        common_name AS o_common_name,
        species_aggregate AS o_species_aggregate,
        species_group AS o_species_group
    FROM export_without_blanks
) UNPIVOT (spp_name FOR spp_type IN (common_name, species_aggregate, species_group))
