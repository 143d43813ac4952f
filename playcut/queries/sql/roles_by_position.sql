-- uses: line_facts, lookup_positions
SELECT line_id, pos::INT AS pos, code, field_no, coalesce(if(field_no >= 0, fields[field_no::BIGINT + 1], NULL), '114') AS candidate
FROM line_facts
JOIN (SELECT code, unnest(positions) AS field_no, generate_subscripts(positions, 1) - 1 AS pos FROM lookup_positions) USING (code)
WHERE params IS NOT NULL
