-- uses: dated_records
SELECT regulation_id, composed_start AS start_date
FROM dated_records
