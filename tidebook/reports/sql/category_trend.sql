-- uses: counted_rows
WITH counts AS (
    SELECT
        fmp, management_category,
        year(effective_date) AS calendar_year,
        count(DISTINCT [regulation_id]) AS n
    FROM counted_rows
    WHERE effective_date IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT fmp, management_category, unnest(years)::INT AS calendar_year
    FROM (
        SELECT DISTINCT
            fmp, management_category,
            generate_series(min(calendar_year) OVER plan, max(calendar_year) OVER plan) AS years
        FROM counts
        WINDOW plan AS (PARTITION BY fmp)
    )
)
SELECT
    g.*,
    coalesce(n, 0) AS nrecs,
    nrecs / nullif(sum(nrecs) OVER (PARTITION BY g.fmp, g.calendar_year), 0) AS perc,
    sum(nrecs) OVER (PARTITION BY g.fmp, g.management_category ORDER BY g.calendar_year)::BIGINT
        AS running_nrecs
FROM grid AS g
LEFT JOIN counts AS c ON c.fmp IS NOT DISTINCT FROM g.fmp
    AND c.management_category IS NOT DISTINCT FROM g.management_category
    AND c.calendar_year = g.calendar_year
