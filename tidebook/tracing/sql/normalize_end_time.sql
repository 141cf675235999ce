-- uses: dated_records
SELECT regulation_id, end_time, end_time_use
FROM dated_records
