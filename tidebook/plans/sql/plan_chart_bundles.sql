-- uses: category_report
SELECT
    fmp,
    fmp AS title,
    row_number() OVER (ORDER BY fmp NULLS LAST)::INT AS plan_no,
    count(DISTINCT [sector_use])::INT AS n_panels,
    list(
        struct_pack(
            panel, sector_use, management_category, nrecs, tot, labels,
            n_below := round(ymin * tot)::BIGINT
        )
        ORDER BY panel, ymin
    ) AS slices
FROM category_report
GROUP BY fmp
