-- uses: team_moves
SELECT role, count(*) FILTER (is_enter) AS n_enters, count(*) FILTER (NOT is_enter) AS n_leaves
FROM team_moves
WHERE leaves_first IS NOT NULL
GROUP BY role
