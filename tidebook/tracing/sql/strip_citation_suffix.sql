SELECT regulation_id, regexp_replace(fr_citation, ' [AB]', '') AS fr_citation
FROM regulations
