-- uses: event_context, valid_events, team_maps
SELECT map_code, count(DISTINCT role) AS n_roles, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
    list(ts_ms || '@' || role || '@' || code ORDER BY ts_ms, line_id, pos) AS timeline
FROM event_context JOIN valid_events USING (line_id, pos, role) JOIN team_maps USING (map_code)
GROUP BY map_code
