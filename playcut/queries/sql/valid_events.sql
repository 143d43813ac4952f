-- uses: parsed_records, line_facts
SELECT line_id, pos, role, ts_ms, r.code, r.params
FROM parsed_records r JOIN line_facts USING (line_id)
WHERE errs IS NULL
