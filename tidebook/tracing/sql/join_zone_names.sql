-- uses: zone_standardization
SELECT regulation_id, zone, zone_use
FROM zone_standardization
