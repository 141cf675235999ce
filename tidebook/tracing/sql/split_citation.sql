-- uses: classified_records
SELECT regulation_id, vol, page
FROM classified_records
