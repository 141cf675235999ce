-- uses: keyed_history, standing_periods
SELECT
    unnest(a.series), a.regulation_id, a.start_date, a.end_date, a.value,
    base.regulation_id AS base_id,
    base.value AS base_value,
    sequel.value AS reverts_to
FROM (
    SELECT DISTINCT series, regulation_id, start_date, end_date, value
    FROM keyed_history
    WHERE adjustment = 1 AND start_date IS NOT NULL
) AS a
LEFT JOIN standing_periods AS base ON base.series = a.series
    AND a.start_date BETWEEN base.valid_from AND coalesce(base.valid_to, 'infinity')
LEFT JOIN standing_periods AS sequel ON sequel.series = a.series
    AND a.end_date + 1 BETWEEN sequel.valid_from AND coalesce(sequel.valid_to, 'infinity')
