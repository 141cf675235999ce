-- uses: counted_rows
SELECT
    fmp, sector_use, management_type_use,
    count(DISTINCT [regulation_id]) AS nrecs,
    count(DISTINCT [regulation_id]) FILTER (detailed = 'YES') AS n_detailed,
    sum(nrecs) OVER (PARTITION BY fmp, sector_use)::BIGINT AS tot,
    nrecs / tot AS perc
FROM counted_rows
LEFT JOIN management_types USING (management_type)
GROUP BY fmp, sector_use, management_type_use
