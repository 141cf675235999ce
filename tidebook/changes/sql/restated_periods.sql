-- uses whole: value_periods, edited_value_periods
WITH sides AS (
    SELECT
        *,
        struct_pack(fmp, sector_use, spp_type, spp_name, zone_use, management_type_use) AS series
    FROM (
        SELECT *, 'old' AS side FROM value_periods
        UNION ALL
        SELECT *, 'new' FROM edited_value_periods
    )
),
stretches AS (
    SELECT *, lead(day) OVER (PARTITION BY series ORDER BY day) - 1 AS through
    FROM (SELECT DISTINCT series, unnest([first_day, last_day + 1]) AS day FROM sides)
),
restated AS (
    SELECT
        s.*,
        struct_pack(
            old_value := o.value, old_units := o.value_units,
            new_value := n.value, new_units := n.value_units
        ) AS limits
    FROM stretches AS s
    LEFT JOIN (FROM sides WHERE side = 'old') AS o
        ON o.series = s.series AND day BETWEEN o.first_day AND o.last_day
    LEFT JOIN (FROM sides WHERE side = 'new') AS n
        ON n.series = s.series AND day BETWEEN n.first_day AND n.last_day
    WHERE o.value IS DISTINCT FROM n.value OR o.value_units IS DISTINCT FROM n.value_units
),
runs AS (
    SELECT
        *,
        through - sum(through - day + 1) OVER (PARTITION BY series, limits ORDER BY day)::INT AS run
    FROM restated
)
SELECT
    unnest(series),
    min(day) AS first_day,
    max(through) AS last_day,
    (max(through) - min(day) + 1)::INT AS n_days,
    CASE
        WHEN limits.old_value IS NULL THEN 'added'
        WHEN limits.new_value IS NULL THEN 'removed'
        ELSE 'changed'
    END AS kind,
    unnest(limits)
FROM runs
GROUP BY series, limits, run
