-- uses: counted_rows
SELECT
    * EXCLUDE (tenths),
    tenths // 10 || if(tenths % 10 = 0, '', '.' || tenths % 10) || '%' AS labels
FROM (
    SELECT
        *,
        sum(nrecs) OVER (PARTITION BY fmp, sector_use)::BIGINT AS tot,
        nrecs / tot AS perc,
        round_even(1000 * nrecs / tot, 0)::INT AS tenths
    FROM (
        SELECT fmp, sector_use, management_category, count(DISTINCT [regulation_id]) AS nrecs
        FROM counted_rows
        GROUP BY ALL
    )
)
