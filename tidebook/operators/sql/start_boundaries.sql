-- uses: dated_records
SELECT
    regulation_id, effective_date, start_day_of_week,
    start_date, start_day_use, start_time_use, start_day_of_week_use
FROM dated_records
