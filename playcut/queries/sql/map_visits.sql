-- uses: event_facts, team_maps
SELECT line_id, pos, role, map_code, map_id, ts_ms AS enter_ms,
    lead(if(is_enter, NULL, ts_ms)) OVER (PARTITION BY role, map_code ORDER BY seq_no) AS leave_ms,
    map_code IN (SELECT map_code FROM team_maps) AS is_team_map
FROM event_facts
WHERE map_code IS NOT NULL
QUALIFY is_enter
