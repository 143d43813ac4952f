-- uses: parsed_records, valid_events, team_maps, team_moves, scope_split, all_segments
SELECT 'records' AS stage, count(*) AS n FROM parsed_records
UNION ALL SELECT 'role_invalid', count(*) FROM parsed_records WHERE role IS NULL
UNION ALL SELECT 'role_dependent', count(*) FROM parsed_records WHERE role_err = 106
UNION ALL SELECT 'role_unexpected', count(*) FROM parsed_records WHERE role_err = 113
UNION ALL SELECT 'valid_events', count(*) FROM valid_events
UNION ALL SELECT 'roles', count(DISTINCT role) FROM valid_events
UNION ALL SELECT 'team_maps', count(*) FROM team_maps
UNION ALL SELECT 'personal_roles', count(DISTINCT role) FROM scope_split WHERE NOT is_team
UNION ALL SELECT 'team_roles', count(DISTINCT role) FROM team_moves WHERE leaves_first IS NOT NULL
UNION ALL SELECT 'personal_segments', count(*) FROM all_segments WHERE kind = 'personal'
UNION ALL SELECT 'team_segments', count(*) FROM all_segments WHERE kind = 'team'
UNION ALL SELECT 'null_marks', count(*) FROM all_segments WHERE mark IS NULL
