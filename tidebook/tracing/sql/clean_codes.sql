SELECT
    regulation_id,
    translate(replace(species_itis, '="', ''), '"' || chr(9), '') AS species_itis
FROM regulations
