-- uses: standing_periods
WITH marked AS (
    SELECT
        *,
        EXISTS (
            FROM standing_periods AS previous
            WHERE previous.series = p.series
                AND previous.valid_to = p.valid_from - 1
                AND previous.value = p.value
                AND previous.value_units IS NOT DISTINCT FROM p.value_units
        ) AS restates
    FROM standing_periods AS p
)
SELECT
    unnest(p.series), p.valid_from, p.regulation_id, p.value,
    original.regulation_id AS original_id,
    original.valid_from AS original_from
FROM (FROM marked WHERE restates) AS p
ASOF JOIN (FROM marked WHERE NOT restates) AS original
    ON original.series = p.series AND original.valid_from < p.valid_from
