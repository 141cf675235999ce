-- uses: dated_records
SELECT regulation_id, composed_end AS end_date
FROM dated_records
