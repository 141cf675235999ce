-- uses: keyed_history, standing_periods
WITH rules AS (
    SELECT *, least(end_date, DATE '2024-12-16') AS last_day
    FROM (
        SELECT
            series, start_date, end_date, vol, page, regulation_id, value, value_units,
            true AS adjusted
        FROM keyed_history
        WHERE adjustment = 1 AND reg_removed = 0 AND status_type = 'SIMPLE'
        UNION ALL BY NAME
        SELECT * RENAME (valid_from AS start_date, valid_to AS end_date), false AS adjusted
        FROM standing_periods
    )
    WHERE start_date <= last_day
),
stretches AS (
    SELECT *, lead(day) OVER (PARTITION BY series ORDER BY day) - 1 AS through
    FROM (SELECT DISTINCT series, unnest([start_date, last_day + 1]) AS day FROM rules)
),
governed AS (
    SELECT s.*, value, value_units, adjusted
    FROM stretches AS s
    JOIN rules AS r ON r.series = s.series AND day BETWEEN start_date AND last_day
    QUALIFY value IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY s.series, day
        ORDER BY adjusted DESC, start_date DESC, vol DESC, page DESC, regulation_id DESC,
            value DESC, value_units DESC
    )
),
runs AS (
    SELECT
        *,
        through - sum(through - day + 1) OVER (
            PARTITION BY series, value, value_units, adjusted ORDER BY day
        )::INT AS run
    FROM governed
)
SELECT unnest(series), min(day) AS first_day, max(through) AS last_day, value, value_units, adjusted
FROM runs
GROUP BY series, value, value_units, adjusted, run
