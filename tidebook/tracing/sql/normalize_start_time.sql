-- uses: dated_records
SELECT regulation_id, start_time_use
FROM dated_records
