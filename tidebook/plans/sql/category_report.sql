-- uses: category_shares
SELECT
    *,
    dense_rank() OVER (PARTITION BY fmp ORDER BY sector_use NULLS LAST)::INT AS panel,
    coalesce(sum(perc) OVER (
        PARTITION BY fmp, sector_use ORDER BY management_category NULLS LAST
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ), 0) AS ymin,
    ymin + perc AS ymax,
    (ymin + ymax) / 2 AS ymid,
    2 * pi() * ymin AS theta_start,
    2 * pi() * ymax AS theta_end,
    2 * pi() * ymid AS theta_label
FROM category_shares
