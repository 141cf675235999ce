-- uses: dated_records
SELECT regulation_id, end_time, end_date
FROM dated_records
