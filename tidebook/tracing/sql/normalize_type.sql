-- uses: classified_records
SELECT regulation_id, management_type, management_type_use
FROM classified_records
