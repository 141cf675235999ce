-- Recurring records that take effect, with their last legally valid day up to the export.
-- uses: dated_records
SELECT *, least(ineffective_date, DATE '2024-12-16') AS valid_through
FROM dated_records
WHERE status_type = 'RECURRING' AND effective_date IS NOT NULL
