-- uses: export_without_blanks
SELECT regulation_id, r.management_category, management_type, detailed
FROM export_without_blanks AS r
LEFT JOIN management_types USING (management_type)
