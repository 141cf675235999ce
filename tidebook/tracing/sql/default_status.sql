-- uses: classified_records
SELECT regulation_id, management_status_use
FROM classified_records
