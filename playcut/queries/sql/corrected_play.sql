-- uses: event_facts, sale_roles_intended, line_facts, scope_pairs_intended
-- The events and their kinds of play with both corrections on. A sale event is never a marker.
WITH all_events AS (
    SELECT line_id, pos, role, ts_ms, event_text, grade, map_id, is_enter,
        code = '5300125' OR is_first_enter AS starts_grade, false AS is_gained
    FROM event_facts
    UNION ALL
    SELECT line_id, pos, candidate::BIGINT::VARCHAR, ts_ms, ts_ms || '@' || l.code || '@' || params, NULL, NULL, false, false, true
    FROM sale_roles_intended JOIN line_facts l USING (line_id)
    WHERE ts_ms IS NOT NULL AND regexp_full_match(candidate, '[0-9]{7,12}')
)
SELECT *, if(is_team, 'team', 'personal') AS kind, if(is_team, is_enter, starts_grade) AS is_marker, if(is_team, map_id, grade) AS mark
FROM (
    SELECT *, EXISTS (SELECT 1 FROM scope_pairs_intended s WHERE s.role = e.role AND e.ts_ms BETWEEN start_ms AND end_ms) AS is_team
    FROM all_events e
)
