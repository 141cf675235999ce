-- Cleaned records with their classes, and the list of sectors that each binds.
-- uses: record_cleaning
SELECT
    * REPLACE (
        coalesce(MAP {'CLOSURE': 'CLOSE', 'REOPENING': 'OPEN'}[management_type], value) AS value
    ),
    if(
        sector = 'ALL' AND management_category <> 'CATCH LIMITS',
        ['RECREATIONAL', 'COMMERCIAL'],
        coalesce(regexp_split_to_array(sector, '[^\p{L}\p{Nd}.]+'), [NULL])
    ) AS sectors,
    try_cast(regexp_extract(fr_citation, '^\s*([+-]?\d+)\s*?( FR|$)', 1) AS INT) AS vol,
    try_cast(regexp_extract(fr_citation, '(^|FR )\s*([+-]?\d+)\s*$', 2) AS INT) AS page,
    coalesce(
        management_type LIKE '%ADJUSTMENT%'
        OR management_type = 'REOPENING' AND (
            strftime(ineffective_date, '%m-%d') <> '12-31'
            OR ineffective_date IS NOT NULL
            AND management_category IS DISTINCT FROM 'TEMPORAL CONTROLS'
        ),
        false
    )::INT AS adjustment,
    if(management_type = 'REOPENING', 'CLOSURE', regexp_replace(management_type, ' ADJUSTMENT', ''))
        AS management_type_use,
    coalesce(management_status, 'ONCE') AS management_status_use,
    coalesce(MAP {
        'ONCE': 'SIMPLE',
        'SEASONAL': 'RECURRING',
        'WEEKLY RECURRING': 'RECURRING',
        'MONTHLY RECURRING': 'RECURRING',
        'DAILY': 'RECURRING'
    }[management_status_use], 'COMPLEX') AS status_type,
    coalesce(effective_date = ineffective_date, false)::INT AS reg_removed,
    (
        status_type = 'SIMPLE' AND record_cleaning.value IS NULL
        AND coalesce(management_type, '') NOT IN ('CLOSURE', 'REOPENING')
    )::INT AS general,
    (status_type = 'COMPLEX')::INT AS complex
FROM record_cleaning
