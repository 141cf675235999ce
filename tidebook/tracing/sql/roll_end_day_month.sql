-- uses: dated_records
SELECT regulation_id, end_day_use, end_month_use
FROM dated_records
