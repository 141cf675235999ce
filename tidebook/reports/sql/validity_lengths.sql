-- The sorted lengths whose quantiles approx_validity_quantiles estimates.
-- uses: record_cleaning
SELECT fmp, management_category, list_sort(list(ineffective_date - effective_date)) AS lengths
FROM record_cleaning
WHERE ineffective_date > effective_date
GROUP BY ALL
