-- uses: scope_split
SELECT role, count(*) AS n_events FROM scope_split WHERE NOT is_team GROUP BY role
