-- uses: dated_records
SELECT
    regulation_id, stated_start, stated_end, start_date, end_date,
    coalesce(stated_start < effective_date, false) AS start_raised,
    coalesce(stated_end > ineffective_date, false) AS end_lowered,
    coalesce(end_date < start_date, false) AS inverted
FROM dated_records
WHERE status_type = 'SIMPLE' AND (start_raised OR end_lowered OR inverted)
