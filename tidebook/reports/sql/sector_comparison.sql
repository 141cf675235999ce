-- uses: counted_rows
WITH per_regulation AS (
    SELECT
        fmp, common_name, regulation_id,
        count(*) FILTER (sector_use = 'COMMERCIAL') > 0 AS commercial,
        count(*) FILTER (sector_use = 'RECREATIONAL') > 0 AS recreational
    FROM counted_rows
    WHERE regulation_id IS NOT NULL AND common_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    fmp, common_name,
    count(*) FILTER (commercial AND recreational) AS n_both,
    count(*) FILTER (commercial AND NOT recreational) AS n_commercial_only,
    count(*) FILTER (recreational AND NOT commercial) AS n_recreational_only,
    count(*) FILTER (NOT commercial AND NOT recreational) AS n_neither
FROM per_regulation
GROUP BY ALL
