-- uses: recurring_rules
WITH seasons AS (
    SELECT
        *,
        year + ([end_month, end_day] < [start_month, start_day])::INT AS last_year,
        try(make_date(year, start_month, start_day)) + starts_late::INT AS begins,
        try(make_date(last_year, end_month, end_day)) - ends_early::INT AS ends
    FROM (
        SELECT *, unnest(generate_series(year(effective_date) - 2, year(valid_through) + 1)) AS year
        FROM recurring_rules
        WHERE management_status = 'SEASONAL'
    )
)
SELECT DISTINCT
    regulation_id,
    greatest(begins, effective_date) AS first_day,
    least(ends, valid_through) AS last_day
FROM seasons
WHERE begins IS NOT NULL AND ends IS NOT NULL AND first_day <= last_day
