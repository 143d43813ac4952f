-- uses: line_facts
-- The candidate that each parsable line would have if the lookup lacked its code.
SELECT line_id, code,
    CASE code
        WHEN '5300210' THEN CASE
            WHEN len(string_split(rtrim(line, '['), '[')) = 5 THEN coalesce(fields[1], '')
            WHEN len(fields) > 2 THEN fields[2]
            ELSE '108' END
        WHEN '5300510' THEN coalesce(nullif(regexp_extract(params, 'playerId=([0-9]{7,12})', 1), ''), '109')
        WHEN '5300581' THEN if(len(string_split(params, ' ')) > 2, string_split(params, ' ')[2], '110')
        WHEN '5300585' THEN '111'
        WHEN '5300586' THEN '112'
        ELSE '113'
    END AS candidate
FROM line_facts
WHERE params IS NOT NULL
