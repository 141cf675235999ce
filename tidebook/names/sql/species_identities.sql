-- uses: record_cleaning
WITH RECURSIVE uses AS (
    SELECT DISTINCT common_name, species_itis FROM record_cleaning WHERE common_name IS NOT NULL
),
reachable AS (
    SELECT common_name, common_name AS reached FROM uses
    UNION
    SELECT reachable.common_name, there.common_name
    FROM reachable
    JOIN uses AS here ON here.common_name = reached
    JOIN uses AS there ON there.species_itis = here.species_itis
),
identities AS (SELECT common_name, min(reached) AS identity_name FROM reachable GROUP BY ALL),
sizes AS (
    SELECT
        identity_name,
        count(DISTINCT common_name) AS n_names,
        count(DISTINCT species_itis) AS n_codes,
        count(DISTINCT regulation_id) AS n_regulations
    FROM record_cleaning JOIN identities USING (common_name)
    GROUP BY ALL
)
SELECT * FROM identities JOIN sizes USING (identity_name)
