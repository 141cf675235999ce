-- uses: dated_records
SELECT regulation_id, end_day_of_week_use
FROM dated_records
