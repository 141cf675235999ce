-- The counts that approx_regulation_counts estimates.
-- uses: counted_rows
SELECT
    if(grouping(sector_use) = 1, 'plan', 'category') AS scope,
    fmp, sector_use, management_category,
    count(DISTINCT regulation_id) AS nrecs
FROM counted_rows
WHERE regulation_id IS NOT NULL
GROUP BY GROUPING SETS ((fmp, sector_use, management_category), (fmp))
