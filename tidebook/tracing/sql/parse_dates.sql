-- uses: record_cleaning
SELECT regulation_id, effective_date, ineffective_date
FROM record_cleaning
