-- uses: classified_records
SELECT
    vol, page,
    count(DISTINCT regulation_id) AS n_regulations,
    count(DISTINCT fmp) AS n_plans,
    count(DISTINCT management_category) AS n_categories,
    count(DISTINCT common_name) AS n_species,
    min(effective_date) AS first_effective,
    max(effective_date) AS last_effective
FROM classified_records
WHERE regexp_full_match(fr_citation, '\d{1,9} FR \d{1,9}')
GROUP BY ALL
