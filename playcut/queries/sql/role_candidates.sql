-- uses: extract_fields, roles_by_position, roles_special
SELECT line_id, pos, candidate FROM roles_by_position
UNION ALL SELECT line_id, 0, candidate FROM roles_special
UNION ALL SELECT line_id, 0, '106' FROM extract_fields WHERE code IS NULL OR params IS NULL
