-- uses: parsed_records, line_facts, lookup_upsert, fallback_candidates
WITH listed AS (
    SELECT code, unnest(positions) AS field_no, generate_subscripts(positions, 1) - 1 AS pos FROM lookup_upsert
), reparsed AS (
    SELECT l.line_id, coalesce(pos, 0)::INT AS pos, l.code, ts_ms,
        if(pos IS NULL, f.candidate, coalesce(if(field_no >= 0, fields[field_no::BIGINT + 1], NULL), '114')) AS found
    FROM line_facts l JOIN fallback_candidates f ON f.line_id = l.line_id LEFT JOIN listed ON listed.code = l.code
    WHERE l.line_id IN (SELECT line_id FROM parsed_records WHERE role_err = 113)
)
SELECT line_id, pos, code, CASE WHEN regexp_full_match(found, '[0-9]{7,12}') THEN found::BIGINT::VARCHAR END AS role, ts_ms,
    nullif(concat_ws('@',
        CASE WHEN role IS NOT NULL THEN NULL WHEN regexp_full_match(found, '[0-9]{3}') THEN found::INT ELSE 115 END,
        if(ts_ms IS NULL, 102, NULL)), '') AS errs
FROM reparsed
