-- uses: team_moves
SELECT e.role, e.move_no AS scope_no, e.ts_ms AS start_ms, l.ts_ms AS end_ms
FROM team_moves e JOIN team_moves l ON l.role = e.role AND l.move_no = e.move_no + if(e.leaves_first, 1, 0)
WHERE e.is_enter AND NOT l.is_enter
