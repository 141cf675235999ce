-- uses: sector_expansion
SELECT regulation_id, sector, sector_use
FROM sector_expansion
