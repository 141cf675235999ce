-- One row per exported record and column, with null as ''.
SELECT regulation_id, column_name, text
FROM (
    SELECT regulation_id, coalesce(COLUMNS(* EXCLUDE regulation_id)::VARCHAR, '') FROM regulations
) UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE regulation_id)))
