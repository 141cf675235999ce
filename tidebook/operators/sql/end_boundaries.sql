-- uses: dated_records
SELECT
    regulation_id, ineffective_date, end_day_of_week,
    end_date, end_day_use, end_month_use, end_year_use, end_time_use, end_day_of_week_use
FROM dated_records
