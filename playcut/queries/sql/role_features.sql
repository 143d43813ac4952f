-- uses: play_events, teammate_links
SELECT role, count(*) AS n_events, count(DISTINCT event_date) AS n_days, count(DISTINCT code) AS n_codes,
    entropy(code) AS code_entropy, avg(is_team::INT) AS team_share,
    avg(gap_ms) FILTER (gap_ms <= 1800000) AS mean_gap_ms, stddev_pop(gap_ms) FILTER (gap_ms <= 1800000) AS sd_gap_ms,
    (SELECT count(*) FROM teammate_links t WHERE t.role = e.role) AS n_teammates
FROM play_events e
GROUP BY role
