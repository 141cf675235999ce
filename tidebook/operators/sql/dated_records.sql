-- Classified records with their first and last whole day, and the stages on the way there.
-- uses: classified_records, weekdays
SELECT
    r.* REPLACE (opens.name AS start_day_of_week, closes.name AS end_day_of_week),
    start_time IS NOT DISTINCT FROM '11:59:00 PM' AS starts_late,
    end_time IS NOT DISTINCT FROM '12:01:00 AM' AS ends_early,
    if(start_year BETWEEN 1 AND 9999, try(make_date(start_year, start_month, start_day)), NULL)
        AS stated_start,
    if(end_year BETWEEN 1 AND 9999, try(make_date(end_year, end_month, end_day)), NULL)
        AS stated_end,
    list_count([start_year, start_month, start_day]) = 3 AS states_start,
    list_count([end_year, end_month, end_day]) = 3 AS states_end,
    if(status_type = 'SIMPLE' AND states_start, stated_start, effective_date) AS composed_start,
    if(status_type = 'SIMPLE' AND states_end, stated_end, ineffective_date) AS composed_end,
    if(composed_start < effective_date, effective_date, composed_start) AS clamped_start,
    if(composed_end > ineffective_date, ineffective_date, composed_end) AS capped_end,
    clamped_start + starts_late::INT AS start_date,
    capped_end - ends_early::INT AS end_date,
    start_day + starts_late::INT AS start_day_use,
    if(starts_late, NULL, start_time) AS start_time_use,
    if(starts_late, opens.day_after, opens.name) AS start_day_of_week_use,
    if(ends_early, coalesce(day(end_date)::INT, end_day), end_day) AS end_day_use,
    if(ends_early, coalesce(month(end_date)::INT, end_month), end_month) AS end_month_use,
    if(ends_early AND end_month = 1 AND end_day = 1, end_year - 1, end_year) AS end_year_use,
    if(
        ends_early,
        if(end_day = 1 AND status_type = 'RECURRING', end_time, NULL),
        nullif(end_time, '11:59:00 PM')
    ) AS end_time_use,
    if(ends_early AND end_day <> 1, closes.day_before, closes.name) AS end_day_of_week_use
FROM classified_records AS r
LEFT JOIN weekdays AS opens ON opens.name = r.start_day_of_week
LEFT JOIN weekdays AS closes ON closes.name = r.end_day_of_week
