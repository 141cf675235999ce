-- The export with '' as null, and otherwise as it was delivered.
SELECT * REPLACE (
    nullif(fmp, '') AS fmp,
    nullif(sector, '') AS sector,
    nullif(management_category, '') AS management_category,
    nullif(management_type, '') AS management_type,
    nullif(management_status, '') AS management_status,
    nullif(value, '') AS value,
    nullif(fr_citation, '') AS fr_citation,
    nullif(zone, '') AS zone,
    nullif(species_itis, '') AS species_itis,
    nullif(common_name, '') AS common_name,
    nullif(species_aggregate, '') AS species_aggregate,
    nullif(species_group, '') AS species_group,
    nullif(effective_date, '') AS effective_date,
    nullif(ineffective_date, '') AS ineffective_date,
    nullif(start_time, '') AS start_time,
    nullif(end_time, '') AS end_time,
    nullif(start_day_of_week, '') AS start_day_of_week,
    nullif(end_day_of_week, '') AS end_day_of_week,
    nullif(value_units, '') AS value_units,
    nullif(notes, '') AS notes
)
FROM regulations
