-- uses: dated_records
SELECT regulation_id, clamped_start AS start_date
FROM dated_records
