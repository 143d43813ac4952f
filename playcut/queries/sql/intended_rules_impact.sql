-- uses: corrected_play, scope_split, all_segments, log_to_segments_intended
SELECT c.role, count(*) FILTER (s.is_team IS NULL) AS n_gained,
    count(*) FILTER (c.is_team AND NOT s.is_team) AS n_to_team,
    count(*) FILTER (s.is_team AND NOT c.is_team) AS n_to_personal,
    (SELECT count(*) FROM all_segments x WHERE x.role = c.role AND x.kind = 'personal') AS personal_before,
    (SELECT count(*) FROM log_to_segments_intended x WHERE x.role = c.role AND x.kind = 'personal') AS personal_after,
    (SELECT count(*) FROM all_segments x WHERE x.role = c.role AND x.kind = 'team') AS team_before,
    (SELECT count(*) FROM log_to_segments_intended x WHERE x.role = c.role AND x.kind = 'team') AS team_after
FROM corrected_play c LEFT JOIN scope_split s USING (line_id, pos)
GROUP BY c.role
