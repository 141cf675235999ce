-- uses: edited_records
SELECT
    lookup, lookup_key,
    count(*) AS n_changes,
    min(changed_at) AS first_seen,
    max(changed_at) AS last_seen
FROM (
    SELECT 'type' AS lookup, management_type AS lookup_key, changed_at
    FROM edited_records ANTI JOIN management_types USING (management_type)
    UNION ALL
    SELECT 'zone', zone, changed_at
    FROM edited_records ANTI JOIN zone_names USING (zone)
)
WHERE lookup_key <> ''
GROUP BY ALL
