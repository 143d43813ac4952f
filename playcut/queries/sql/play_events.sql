-- uses: event_facts, scope_pairs
-- Each event with its kind of play, and whether it is a marker there and with which mark.
SELECT *, if(is_team, 'team', 'personal') AS kind,
    if(is_team, is_enter, code = '5300125' OR is_first_enter) AS is_marker,
    if(is_team, map_id, grade) AS mark
FROM (
    SELECT *, EXISTS (SELECT 1 FROM scope_pairs s WHERE s.role = e.role AND e.ts_ms BETWEEN start_ms AND end_ms) AS is_team
    FROM event_facts e
)
