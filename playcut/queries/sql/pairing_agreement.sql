-- uses: scope_split, corrected_play, map_visits
WITH judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM map_visits v WHERE v.role = e.role AND is_team_map AND ts_ms BETWEEN enter_ms AND leave_ms
    ) AS in_visit
    FROM (
        SELECT 'default' AS pairing, role, ts_ms, is_team FROM scope_split
        UNION ALL SELECT 'corrected', role, ts_ms, is_team FROM corrected_play WHERE NOT is_gained
    ) e
)
SELECT pairing, count(*) FILTER (is_team) AS n_team_events, count(*) FILTER (in_visit) AS n_visit_events,
    count(*) FILTER (is_team AND in_visit) AS n_both,
    n_both / nullif(count(*) FILTER (is_team OR in_visit), 0) AS agreement
FROM judged
GROUP BY pairing
