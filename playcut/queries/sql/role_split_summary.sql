-- uses: scope_split, scope_pairs, team_moves
SELECT role, count(*) FILTER (NOT is_team) AS n_personal, count(*) FILTER (is_team) AS n_team,
    CASE WHEN role IN (SELECT role FROM team_moves WHERE leaves_first IS NOT NULL)
        THEN (SELECT count(*) FROM scope_pairs s WHERE s.role = e.role) END AS n_scopes,
    min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
FROM scope_split e
GROUP BY role
