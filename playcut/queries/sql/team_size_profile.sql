-- uses: event_facts
SELECT n_enters, count(*) AS n_maps, count(*) FILTER (n_roles = 1) AS n_solo_maps, avg(span_ms) AS mean_span_ms,
    n_enters BETWEEN 2 AND 6 AS is_team_size
FROM (
    SELECT count(*) AS n_enters, count(DISTINCT role) AS n_roles, max(ts_ms) - min(ts_ms) AS span_ms
    FROM event_facts WHERE is_enter GROUP BY map_code
)
GROUP BY n_enters
