-- uses: latest_changes
SELECT * FROM regulations ANTI JOIN latest_changes USING (regulation_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, op, changed_at, received_at) FROM latest_changes WHERE op <> 'DELETE'
