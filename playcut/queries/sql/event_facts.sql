-- uses: valid_events, line_facts
-- Each event with what its parameters say and its place in its role's history.
SELECT e.*, file_name, server_name, delivered_on,
    epoch_ms(e.ts_ms)::DATE AS event_date,
    e.ts_ms || '@' || e.code || '@' || e.params AS event_text,
    if(e.code IN ('5300055', '5300060'), fields[-1], NULL) AS map_code,
    string_split(rtrim(e.params, ','), ',')[3] AS grade,
    string_split(rtrim(e.params, ','), ',')[14] AS map_id,
    e.code = '5300055' AS is_enter,
    e.code = '5300055' AND regexp_full_match(split_part(e.params, '@', 1), '[\x00-\x20]*1[\x00-\x20]*') AS is_first_enter,
    row_number() OVER history AS seq_no,
    e.ts_ms - lag(e.ts_ms) OVER history AS gap_ms
FROM valid_events e JOIN line_facts USING (line_id)
WINDOW history AS (PARTITION BY role ORDER BY e.ts_ms, line_id, pos)
