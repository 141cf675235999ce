-- uses: plan_report
SELECT fmp, sector_use, management_category, nrecs
FROM plan_report
