-- uses: extract_fields, role_candidates
WITH checked AS (
    SELECT line_id, pos,
        CASE WHEN regexp_full_match(candidate, '[0-9]{7,12}') THEN candidate::BIGINT::VARCHAR END AS role,
        CASE WHEN regexp_full_match(candidate, '[0-9]{7,12}') THEN NULL
            WHEN regexp_full_match(candidate, '[0-9]{3}') THEN candidate::INT
            ELSE 115 END AS role_err
    FROM role_candidates
)
SELECT line_id, pos, role, role_err, ts_text, code, params,
    nullif(concat_ws('@', role_err, if(ts_text IS NULL, 102, NULL), if(code IS NULL, 101, NULL), if(params IS NULL, 104, NULL)), '') AS errs
FROM checked JOIN extract_fields USING (line_id)
