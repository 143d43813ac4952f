-- uses: parsed_records, extract_fields
SELECT line_id, pos, r.code, errs || '@' || line AS record_text
FROM parsed_records r JOIN extract_fields USING (line_id)
WHERE role_err = 113
ORDER BY md5('11-' || line_id || '-' || pos)
LIMIT 100
