-- uses: keyed_history
SELECT
    unnest(series), * EXCLUDE (series),
    start_date = max(start_date) OVER (PARTITION BY series) AS is_newest
FROM (
    SELECT DISTINCT series, regulation_id, status_type, value, start_date, end_date
    FROM keyed_history
    WHERE reg_removed = 0
        AND DATE '2024-12-16' BETWEEN start_date AND coalesce(end_date, 'infinity')
)
