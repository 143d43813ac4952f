WITH trimmed AS (
    SELECT line_id, regexp_replace(coalesce(line, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
    FROM game_log
), with_body AS (
    SELECT *, nullif(regexp_extract(line, 'INFO\|[A-Z]{1,10}\|\[[0-9]{7}\][^\n\r\x{85}\x{2028}\x{2029}]*'), '') AS body
    FROM trimmed
)
SELECT line_id, line,
    nullif(regexp_extract(line, '^2016-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), '') AS ts_text,
    nullif(regexp_extract(line, 'INFO\|[A-Z]{1,10}\|\[([0-9]{7})', 1), '') AS code,
    regexp_replace(string_split(rtrim(body, ']'), ']')[-1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS params
FROM with_body
