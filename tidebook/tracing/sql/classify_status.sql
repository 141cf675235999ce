-- uses: classified_records
SELECT regulation_id, management_status, status_type
FROM classified_records
