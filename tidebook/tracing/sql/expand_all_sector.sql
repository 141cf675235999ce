-- uses: record_cleaning
SELECT
    regulation_id,
    sector,
    if(sector = 'ALL' AND management_category <> 'CATCH LIMITS', 'RECREATIONAL,COMMERCIAL', sector)
        AS sector_use
FROM record_cleaning
