-- uses: keyed_history
SELECT
    unnest(series), adjustment, start_date,
    count(DISTINCT value) AS n_values,
    count(DISTINCT regulation_id) AS n_regulations,
    min(regulation_id) AS first_id,
    max(regulation_id) AS last_id
FROM keyed_history
WHERE start_date IS NOT NULL AND value IS NOT NULL AND reg_removed = 0 AND status_type = 'SIMPLE'
GROUP BY series, adjustment, start_date
HAVING n_values > 1
