-- uses: export_without_blanks
SELECT * REPLACE (
    try_strptime(regexp_extract(effective_date, '^ *(\d\d?/\d\d?/\d{4})', 1), '%m/%d/%Y')::DATE
        AS effective_date,
    try_strptime(regexp_extract(ineffective_date, '^ *(\d\d?/\d\d?/\d{4})', 1), '%m/%d/%Y')::DATE
        AS ineffective_date,
    nullif(translate(replace(species_itis, '="', ''), '"' || chr(9), ''), '') AS species_itis,
    nullif(regexp_replace(fr_citation, ' [AB]', ''), '') AS fr_citation,
    if(regulation_id BETWEEN 11537 AND 11539, 'SMZ - PA - 04 RON MCMANUS MEMORIAL REEF', zone)
        AS zone
)
FROM export_without_blanks
