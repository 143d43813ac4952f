-- uses: team_moves
SELECT roles, count(*) AS n_maps, min(first_ms) AS first_ms, max(last_ms) AS last_ms
FROM (
    SELECT list_sort(list(DISTINCT role)) AS roles, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
    FROM team_moves WHERE is_enter GROUP BY map_code
)
WHERE len(roles) >= 2
GROUP BY roles
