-- uses: exports_as_known AS regulations, counted_rows
SELECT
    known_on, fmp, sector_use, management_category,
    count(DISTINCT [regulation_id]) AS nrecs,
    sum(nrecs) OVER (PARTITION BY known_on, fmp, sector_use)::BIGINT AS tot
FROM counted_rows
GROUP BY known_on, fmp, sector_use, management_category
