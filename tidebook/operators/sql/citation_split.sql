-- uses: classified_records
SELECT regulation_id, fr_citation, vol, page
FROM classified_records
