-- The timeline of standing rules, with the series as a single value.
-- uses: keyed_history
WITH winners AS (
    SELECT *
    FROM keyed_history
    WHERE start_date IS NOT NULL AND adjustment = 0 AND status_type = 'SIMPLE'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY series, start_date
        ORDER BY vol DESC, page DESC, regulation_id DESC, reg_removed DESC,
            end_date DESC, value DESC, value_units DESC
    )
)
SELECT
    series,
    start_date AS valid_from,
    least(end_date, lead(start_date) OVER in_order - 1) AS valid_to,
    regulation_id, value, value_units,
    CASE
        WHEN valid_to IS NULL THEN 'open'
        WHEN valid_to = end_date THEN 'lapsed'
        WHEN lead(reg_removed) OVER in_order = 1 THEN 'removed'
        ELSE 'replaced'
    END AS end_reason
FROM winners
WINDOW in_order AS (PARTITION BY series ORDER BY start_date)
QUALIFY reg_removed = 0 AND coalesce(end_date >= start_date, true)
