-- uses: closure_periods
WITH pieces AS (
    SELECT
        *,
        greatest(closed_from, make_date(calendar_year, 1, 1)) AS first_day,
        least(closed_to, make_date(calendar_year, 12, 31)) - first_day + 1 AS days,
        if(calendar_year = 2024, 351, dayofyear(make_date(calendar_year, 12, 31))) AS year_days
    FROM (
        SELECT *, unnest(generate_series(year(closed_from), year(closed_to)))::INT AS calendar_year
        FROM closure_periods
    )
)
SELECT
    fmp, sector_use, spp_type, spp_name, zone_use, calendar_year,
    sum(days)::INT AS closed_days,
    count(*)::INT AS n_closures,
    max(days)::INT AS longest_days,
    min(first_day) AS first_closed,
    sum(days) / max(year_days) AS closed_share
FROM pieces
GROUP BY ALL
