-- uses: keyed_history
WITH rules AS (
    SELECT *, least(end_date, DATE '2024-12-16') AS last_day
    FROM keyed_history
    WHERE management_type IN ('CLOSURE', 'REOPENING') AND status_type = 'SIMPLE'
        AND reg_removed = 0 AND start_date <= last_day
),
stretches AS (
    SELECT *, lead(day) OVER (PARTITION BY fishery ORDER BY day) - 1 AS through
    FROM (SELECT DISTINCT fishery, unnest([start_date, last_day + 1]) AS day FROM rules)
),
closed AS (
    SELECT s.*
    FROM stretches AS s
    JOIN rules AS r ON r.fishery = s.fishery AND day BETWEEN start_date AND last_day
    QUALIFY management_type = 'CLOSURE' AND 1 = row_number() OVER (
        PARTITION BY s.fishery, day
        ORDER BY start_date DESC, vol DESC, page DESC, regulation_id DESC, management_type
    )
),
runs AS (
    SELECT *, through - sum(through - day + 1) OVER (PARTITION BY fishery ORDER BY day)::INT AS run
    FROM closed
)
SELECT
    unnest(fishery),
    min(day) AS closed_from,
    max(through) AS closed_to,
    sum(through - day + 1)::INT AS n_days
FROM runs
GROUP BY fishery, run
