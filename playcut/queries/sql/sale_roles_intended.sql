-- uses: line_facts, roles_special
WITH tagged AS (
    SELECT line_id, code, fields,
        nullif(regexp_extract(line, 'INFO\|([A-Z]{4,6})', 1), '') AS family,
        regexp_extract(params, 'PlayerId=([0-9]{7,12})', 1) AS player,
        regexp_extract(params, 'SellerId=([0-9]{7,12})', 1) AS seller,
        regexp_extract(params, 'BuyerId=([0-9]{7,12})', 1) AS buyer
    FROM line_facts SEMI JOIN roles_special USING (line_id)
    WHERE code IN ('5300585', '5300586')
), listed AS (
    SELECT *, CASE
        WHEN family = 'PLAYER' THEN [coalesce(fields[1], '')]
        WHEN family = 'SALE' AND code = '5300585' AND player <> '' THEN [player]
        WHEN family = 'SALE' AND code = '5300586' AND seller <> '' AND buyer <> '' THEN [seller, buyer]
        WHEN code = '5300585' THEN ['111']
        ELSE ['112'] END AS candidates
    FROM tagged
)
SELECT line_id, (generate_subscripts(candidates, 1) - 1)::INT AS pos, code, family, unnest(candidates) AS candidate
FROM listed
