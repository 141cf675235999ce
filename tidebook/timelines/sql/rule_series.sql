-- Everything but series_id, whose values are arbitrary.
-- uses: keyed_history
SELECT
    unnest(series),
    count(DISTINCT regulation_id) AS n_regulations,
    count(DISTINCT regulation_id) FILTER (adjustment = 1) AS n_adjustments,
    count(DISTINCT value) AS n_values,
    min(start_date) AS first_start,
    max(start_date) AS last_start
FROM keyed_history
GROUP BY series
