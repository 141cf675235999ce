-- uses: recurring_rules, weekdays
SELECT DISTINCT
    regulation_id,
    greatest(day, effective_date) AS first_day,
    least(day + ((closes.number - isodow(day) + 7) % 7)::INT, valid_through) AS last_day
FROM (
    SELECT
        *, unnest(generate_series(effective_date - 14, valid_through, INTERVAL 1 DAY))::DATE AS day
    FROM recurring_rules
    WHERE management_status = 'WEEKLY RECURRING'
)
JOIN weekdays AS closes ON closes.name = end_day_of_week_use
WHERE upper(dayname(day)) = start_day_of_week_use AND first_day <= last_day
