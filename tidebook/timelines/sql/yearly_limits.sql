-- uses: value_periods
WITH pieces AS (
    SELECT
        *,
        replace(value, ',', '')::DOUBLE AS amount,
        least(last_day, make_date(calendar_year, 12, 31))
            - greatest(first_day, make_date(calendar_year, 1, 1)) + 1 AS days
    FROM (
        SELECT *, unnest(generate_series(year(first_day), year(last_day)))::INT AS calendar_year
        FROM value_periods
    )
    WHERE regexp_full_match(replace(value, ',', ''), '\d+(\.\d+)?')
)
SELECT
    fmp, sector_use, spp_type, spp_name, zone_use, management_type_use, value_units, calendar_year,
    sum(days)::INT AS n_days,
    sum(if(adjusted, days, 0))::INT AS n_adjusted_days,
    min(amount) AS min_value,
    max(amount) AS max_value,
    sum(amount * days) / sum(days) AS mean_value
FROM pieces
GROUP BY ALL
