-- uses: scope_pairs, valid_events
WITH flagged AS (
    SELECT *, coalesce(start_ms > max(end_ms) OVER (
        PARTITION BY role ORDER BY start_ms, scope_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_new
    FROM scope_pairs
    WHERE start_ms <= end_ms
), stretches AS (
    SELECT role, min(start_ms) AS start_ms, max(end_ms) AS end_ms, count(*) AS n_scopes
    FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY role ORDER BY start_ms, scope_no) AS stretch FROM flagged)
    GROUP BY role, stretch
)
SELECT *, (SELECT count(*) FROM valid_events e WHERE e.role = s.role AND ts_ms BETWEEN start_ms AND end_ms) AS n_events
FROM stretches s
