-- uses: classified_records
SELECT regulation_id, fmp, management_category, sector, unnest(sectors) AS sector_use
FROM classified_records
