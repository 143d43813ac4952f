-- uses: lookup_positions, line_facts
WITH listed AS (
    SELECT code, field_no, count(*) AS n_listed FROM (SELECT code, unnest(positions) AS field_no FROM lookup_positions) GROUP BY ALL
), probed AS (
    SELECT listed.*, line_id, if(field_no >= 0, fields[field_no::BIGINT + 1], NULL) AS field
    FROM listed LEFT JOIN line_facts l ON l.code = listed.code AND params IS NOT NULL
)
SELECT code, field_no, n_listed, count(line_id) AS n_lines,
    count(*) FILTER (regexp_full_match(field, '[0-9]{7,12}')) AS n_role,
    count(line_id) FILTER (field IS NULL) AS n_missing,
    count(*) FILTER (NOT regexp_full_match(field, '[0-9]{7,12}')) AS n_other
FROM probed
GROUP BY code, field_no, n_listed
