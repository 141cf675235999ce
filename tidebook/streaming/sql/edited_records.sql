-- The record of every insert and update, once.
SELECT DISTINCT * EXCLUDE (op, received_at) FROM regulation_changes WHERE op <> 'DELETE'
