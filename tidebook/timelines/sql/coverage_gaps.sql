-- uses: rule_periods
WITH uncovered AS (
    SELECT DISTINCT series, end_date + 1 AS gap_from
    FROM rule_periods AS p
    WHERE NOT EXISTS (
        FROM rule_periods AS other
        WHERE other.series = p.series AND p.end_date + 1 BETWEEN other.start_date AND other.last_day
    )
)
SELECT
    unnest(u.series), gap_from,
    min(start_date) - 1 AS gap_to,
    (min(start_date) - gap_from)::INT AS n_days
FROM uncovered AS u
JOIN rule_periods AS later ON later.series = u.series AND later.start_date > gap_from
GROUP BY u.series, gap_from
