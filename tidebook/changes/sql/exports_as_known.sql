-- The whole export once per month, with the changes that had arrived by its known_on.
WITH days AS (SELECT DISTINCT last_day(received_at) + 1 AS known_on FROM regulation_changes),
arrived AS (
    SELECT DISTINCT ON (known_on, regulation_id) *
    FROM days JOIN regulation_changes ON received_at < known_on
    ORDER BY known_on, regulation_id, changed_at DESC, change_id DESC
)
SELECT * FROM (SELECT *, unnest((SELECT list(known_on) FROM days)) AS known_on FROM regulations)
ANTI JOIN arrived USING (known_on, regulation_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, op, changed_at, received_at) FROM arrived WHERE op <> 'DELETE'
