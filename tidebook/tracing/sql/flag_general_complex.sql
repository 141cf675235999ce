-- uses: classified_records
SELECT regulation_id, general, complex
FROM classified_records
