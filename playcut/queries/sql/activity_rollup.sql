-- uses: play_events
SELECT ['day_server', 'day', 'server', 'all'][grouping(event_date, server_name) + 1] AS level, event_date, server_name,
    count(*) AS n_events, count(*) FILTER (is_team) AS n_team_events,
    count(DISTINCT role) AS n_roles, count(DISTINCT role) FILTER (is_team) AS n_team_roles
FROM play_events
GROUP BY CUBE (event_date, server_name)
HAVING count(*) > 0
