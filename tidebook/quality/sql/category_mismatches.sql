-- uses: export_without_blanks
SELECT
    management_type,
    r.management_category,
    upper(t.management_category) AS expected_category,
    count(*) AS n_rows,
    count(*) FILTER (
        sector = 'ALL'
        AND (coalesce(r.management_category, 'CATCH LIMITS') = 'CATCH LIMITS')
            <> (upper(t.management_category) = 'CATCH LIMITS')
    ) AS n_sector_effect
FROM export_without_blanks AS r
JOIN management_types AS t USING (management_type)
WHERE r.management_category IS DISTINCT FROM upper(t.management_category)
GROUP BY ALL
