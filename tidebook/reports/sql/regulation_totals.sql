-- uses: counted_rows
SELECT
    grouping(fmp, sector_use, management_category)::INT AS totalled,
    fmp, sector_use, management_category,
    count(DISTINCT [regulation_id]) AS nrecs
FROM counted_rows
GROUP BY CUBE (fmp, sector_use, management_category)
HAVING nrecs > 0
