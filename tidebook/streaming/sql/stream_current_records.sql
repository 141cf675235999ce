-- uses: latest_changes
SELECT * EXCLUDE (op, received_at), op = 'DELETE' AS is_deleted
FROM latest_changes
JOIN (
    SELECT regulation_id, count(DISTINCT change_id) AS n_changes
    FROM regulation_changes
    GROUP BY ALL
) USING (regulation_id)
