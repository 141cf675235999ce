-- uses: classified_records, history_build
SELECT
    fmp,
    count(*) AS n_records,
    count(*) FILTER (coalesce(common_name, species_aggregate, species_group) IS NULL)
        AS n_without_species,
    sum(len(sectors))::BIGINT AS n_sector_rows,
    sum(len(sectors) * list_count([common_name, species_aggregate, species_group]))::BIGINT
        AS n_species_rows,
    (SELECT count(*) FROM history_build AS h WHERE h.fmp IS NOT DISTINCT FROM r.fmp)
        AS n_history_rows
FROM classified_records AS r
GROUP BY fmp
