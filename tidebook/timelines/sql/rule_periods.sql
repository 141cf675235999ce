-- The distinct periods of the rules that apply on at least one day.
-- uses: keyed_history
SELECT DISTINCT
    series, regulation_id, start_date, end_date, coalesce(end_date, 'infinity') AS last_day
FROM keyed_history
WHERE reg_removed = 0 AND start_date <= last_day
