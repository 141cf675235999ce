-- uses: species_unpivot
SELECT regulation_id, spp_type, spp_name
FROM species_unpivot
