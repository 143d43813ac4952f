-- uses: line_facts, roles_special, valid_events
WITH covered AS (
    SELECT code, fields, count(*) OVER (PARTITION BY code) AS n_lines
    FROM line_facts SEMI JOIN roles_special USING (line_id)
    WHERE code NOT IN ('5300210', '5300510', '5300581', '5300585', '5300586')
), spread AS (
    SELECT code, n_lines, unnest(fields) AS field, (generate_subscripts(fields, 1) - 1)::INT AS field_no FROM covered
)
SELECT code, field_no, n_lines, count(*) AS n_role_like, count(role) AS n_known, count(role) / n_lines AS known_share
FROM spread LEFT JOIN (SELECT DISTINCT role FROM valid_events) ON role = try_cast(field AS BIGINT)::VARCHAR
WHERE regexp_full_match(field, '[0-9]{7,12}')
GROUP BY code, field_no, n_lines
