-- uses: export_without_blanks, resolve_zone_names
WITH entries AS (
    SELECT zone, count(*) AS n_entries, count(DISTINCT [zone_use]) AS n_standard_names
    FROM resolve_zone_names
    GROUP BY zone
    HAVING n_entries > 1
),
counted AS (
    SELECT
        *,
        (
            SELECT count(*) FROM export_without_blanks AS r
            WHERE r.zone IS NOT DISTINCT FROM entries.zone
        ) AS n_records
    FROM entries
)
SELECT *, n_records * (n_entries - 1) AS extra_rows FROM counted
