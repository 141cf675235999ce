SELECT
    column_name,
    count(*) AS n_rows,
    count(*) - count(text) AS n_null,
    count(*) FILTER (text = '') AS n_blank,
    count(*) FILTER (regexp_matches(text, '^[ \t]|[ \t]$')) AS n_padded,
    count(*) FILTER (regexp_matches(text, '[^\x00-\x7F]')) AS n_non_ascii,
    count(DISTINCT text) AS n_distinct,
    max(length(text))::INT AS max_length
FROM (SELECT COLUMNS(*)::VARCHAR FROM regulations)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
