-- uses: classified_records
SELECT
    regulation_id, management_status, management_status_use, status_type,
    reg_removed, general, complex
FROM classified_records
