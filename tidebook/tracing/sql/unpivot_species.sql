-- uses: record_cleaning
SELECT regulation_id, upper(spp_type) AS spp_type, spp_name
FROM record_cleaning
UNPIVOT INCLUDE NULLS (spp_name FOR spp_type IN (common_name, species_aggregate, species_group))
