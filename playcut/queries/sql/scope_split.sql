-- uses: play_events
SELECT line_id, pos, role, ts_ms, code, is_team FROM play_events
