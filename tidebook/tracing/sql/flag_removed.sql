-- uses: classified_records
SELECT regulation_id, reg_removed
FROM classified_records
