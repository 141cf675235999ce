-- uses: classified_records
SELECT regulation_id, management_type, adjustment
FROM classified_records
