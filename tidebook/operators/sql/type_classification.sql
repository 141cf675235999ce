-- uses: classified_records
SELECT
    regulation_id, management_category, management_type, ineffective_date,
    adjustment, management_type_use, value
FROM classified_records
