WITH spellings AS (
    SELECT
        column_name, spelling,
        upper(spelling).regexp_replace('[–—]', '-', 'g').regexp_replace('[ \t\x{A0}]+', ' ', 'g')
            .regexp_replace('^ | $', '', 'g') AS folded,
        count(*) AS n_rows
    FROM regulations
    UNPIVOT (spelling FOR column_name IN (zone, common_name, species_aggregate, species_group))
    GROUP BY ALL
)
SELECT
    *,
    first(spelling) OVER (PARTITION BY column_name, folded ORDER BY n_rows DESC, spelling)
        AS preferred
FROM spellings
WHERE folded <> ''
QUALIFY count(*) OVER (PARTITION BY column_name, folded) > 1
