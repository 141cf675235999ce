-- History rows with their series and fishery as single values, within which null equals null.
-- uses: history_build
SELECT
    *,
    struct_pack(fmp, sector_use, spp_type, spp_name, zone_use) AS fishery,
    struct_pack(fmp, sector_use, spp_type, spp_name, zone_use, management_type_use) AS series
FROM history_build
