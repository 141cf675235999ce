-- uses: type_detail_lookup
SELECT regulation_id, management_type, detailed
FROM type_detail_lookup
