-- uses: dated_records
SELECT regulation_id, start_day, start_day_use
FROM dated_records
