-- uses: recurring_rules
WITH stretches AS (
    SELECT
        *,
        if(end_day < start_day, last_day(month) + 1, month) AS last_month,
        least(month + start_day - 1, last_day(month)) + starts_late::INT AS begins,
        least(last_month + end_day - 1, last_day(last_month)) - ends_early::INT AS ends
    FROM (
        SELECT
            *,
            unnest(generate_series(
                date_trunc('month', effective_date - 70), valid_through + 40, INTERVAL 1 MONTH
            ))::DATE AS month
        FROM recurring_rules
        WHERE management_status = 'MONTHLY RECURRING'
            AND start_day BETWEEN 1 AND 31 AND end_day BETWEEN 1 AND 31
    )
)
SELECT DISTINCT
    regulation_id,
    greatest(begins, effective_date) AS first_day,
    least(ends, valid_through) AS last_day
FROM stretches
WHERE first_day <= last_day
