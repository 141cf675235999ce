-- uses: category_report
SELECT fmp, sector_use, management_category, nrecs, tot, perc, labels, panel
FROM category_report
