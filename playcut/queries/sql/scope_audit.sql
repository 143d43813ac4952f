-- uses: scopes_with_maps, valid_events
SELECT role, scope_no, enter_map, leave_map,
    CASE WHEN start_ms > end_ms THEN 'inverted' WHEN enter_map <> leave_map THEN 'cross_map' ELSE 'same_map' END AS verdict,
    (SELECT count(*) FROM valid_events e WHERE e.role = s.role AND ts_ms BETWEEN start_ms AND end_ms) AS n_events
FROM scopes_with_maps s
