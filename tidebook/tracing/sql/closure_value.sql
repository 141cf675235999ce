-- uses: classified_records
SELECT regulation_id, management_type, value
FROM classified_records
