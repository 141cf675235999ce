-- uses: dated_records
SELECT regulation_id, capped_end AS end_date
FROM dated_records
