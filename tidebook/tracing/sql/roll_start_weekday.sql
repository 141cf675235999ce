-- uses: dated_records
SELECT regulation_id, start_day_of_week_use
FROM dated_records
