-- uses: dated_records
SELECT regulation_id, start_day_of_week, end_day_of_week
FROM dated_records
