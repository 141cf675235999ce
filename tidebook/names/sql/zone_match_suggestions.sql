WITH listed AS (
    SELECT DISTINCT zone AS suggestion, upper(trim(regexp_replace(zone, ' +', ' ', 'g'), ' ')) AS name
    FROM zone_names
    WHERE zone <> ''
),
unlisted AS (
    SELECT zone, upper(trim(regexp_replace(zone, ' +', ' ', 'g'), ' ')) AS text, count(*) AS n_rows
    FROM regulations ANTI JOIN zone_names USING (zone)
    WHERE zone <> ''
    GROUP BY ALL
),
-- DuckDB counts edits in bytes, so the wide characters of zone names get one-byte stand-ins.
near AS (
    SELECT
        zone, suggestion, name,
        levenshtein(translate(text, '°–ÉÔ', 'dneo'), translate(name, '°–ÉÔ', 'dneo'))::INT
            AS distance
    FROM unlisted JOIN listed ON length(name) BETWEEN length(text) - 2 AND length(text) + 2
    WHERE distance <= 2
)
SELECT DISTINCT ON (zone) zone, n_rows, suggestion, distance
FROM unlisted LEFT JOIN near USING (zone)
ORDER BY zone, distance, name, suggestion
