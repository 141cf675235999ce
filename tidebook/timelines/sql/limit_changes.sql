-- uses: standing_periods
WITH compared AS (
    SELECT
        *,
        replace(value, ',', '')::DOUBLE AS new_value,
        lag(new_value) OVER in_order AS old_value,
        (valid_from - lag(valid_from) OVER in_order)::INT AS days_since
    FROM standing_periods
    WHERE regexp_full_match(replace(value, ',', ''), '\d+(\.\d+)?')
    WINDOW in_order AS (PARTITION BY series, value_units ORDER BY valid_from)
)
SELECT
    unnest(series), valid_from, regulation_id, value_units, old_value, new_value,
    (new_value - old_value) / nullif(old_value, 0) AS relative_change,
    days_since
FROM compared
WHERE old_value <> new_value
