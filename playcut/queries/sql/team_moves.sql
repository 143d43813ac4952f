-- uses: event_facts, team_maps
-- The enters and leaves of team maps, numbered separately per role.
SELECT role, is_enter, ts_ms, map_code,
    row_number() OVER (PARTITION BY role, is_enter ORDER BY seq_no) AS move_no,
    min(if(is_enter, ts_ms, NULL)) OVER (PARTITION BY role) > min(if(is_enter, NULL, ts_ms)) OVER (PARTITION BY role) AS leaves_first
FROM event_facts SEMI JOIN team_maps USING (map_code)
