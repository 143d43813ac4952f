-- uses: team_moves
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY role) AS n_maps FROM (SELECT DISTINCT role, map_code FROM team_moves WHERE is_enter)
)
SELECT a.role AS role_a, b.role AS role_b, count(*) AS n_shared, count(*) / (a.n_maps + b.n_maps - count(*)) AS overlap
FROM members a JOIN members b ON a.map_code = b.map_code AND a.role < b.role
GROUP BY a.role, b.role, a.n_maps, b.n_maps
