-- uses: parsed_records, extract_fields
SELECT if(role_err = 106, 'role-dep', 'role-unexp') AS folder, errs || '@' || line AS record_text
FROM parsed_records JOIN extract_fields USING (line_id)
WHERE role_err IN (106, 113)
