-- uses: export_without_blanks, weekdays
WITH parsed AS (
    SELECT
        *,
        try_strptime(regexp_extract(effective_date, '^ *(\d\d?/\d\d?/\d{4})', 1), '%m/%d/%Y')
            AS effective,
        try_strptime(regexp_extract(ineffective_date, '^ *(\d\d?/\d\d?/\d{4})', 1), '%m/%d/%Y')
            AS ineffective
    FROM export_without_blanks
),
checked AS (
    SELECT
        regulation_id,
        fmp,
        regulation_id IS NULL AS no_id,
        coalesce(common_name, species_aggregate, species_group) IS NULL AS no_species,
        effective_date IS NULL AS no_effective_date,
        effective_date IS NOT NULL AND effective IS NULL AS bad_effective_date,
        ineffective_date IS NOT NULL AND ineffective IS NULL AS bad_ineffective_date,
        ineffective < effective AS lapses_before_effect,
        list_count([start_year, start_month, start_day]) = 3 AND (
            start_year NOT BETWEEN 1 AND 9999
            OR try(make_date(start_year, start_month, start_day)) IS NULL
        ) AS bad_start_parts,
        list_count([end_year, end_month, end_day]) = 3 AND (
            end_year NOT BETWEEN 1 AND 9999 OR try(make_date(end_year, end_month, end_day)) IS NULL
        ) AS bad_end_parts,
        start_day_of_week NOT IN (SELECT name FROM weekdays)
            OR end_day_of_week NOT IN (SELECT name FROM weekdays) AS bad_weekday,
        NOT regexp_full_match(coalesce(fr_citation, ''), '\d+ FR \d+( [AB])?') AS bad_citation
    FROM parsed
)
SELECT regulation_id, fmp, issue
FROM checked UNPIVOT (found FOR issue IN (COLUMNS(* EXCLUDE (regulation_id, fmp))))
WHERE found
