-- uses: dated_records
SELECT regulation_id, start_time, start_date
FROM dated_records
