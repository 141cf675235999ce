-- uses: dated_records
SELECT regulation_id, end_year, end_year_use
FROM dated_records
