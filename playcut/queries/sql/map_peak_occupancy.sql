-- uses: map_visits
WITH visits AS (
    SELECT * FROM map_visits WHERE map_id IS NOT NULL AND leave_ms > enter_ms
), levels AS (
    SELECT map_id, ts_ms, sum(step) OVER (PARTITION BY map_id ORDER BY ts_ms) AS present
    FROM (SELECT map_id, enter_ms AS ts_ms, 1 AS step FROM visits UNION ALL SELECT map_id, leave_ms, -1 FROM visits)
)
SELECT *
FROM (SELECT map_id, count(*) AS n_visits, sum(leave_ms - enter_ms)::BIGINT AS total_ms FROM visits GROUP BY map_id)
JOIN (SELECT map_id, max(present)::BIGINT AS peak, first(ts_ms ORDER BY present DESC, ts_ms) AS peak_ms FROM levels GROUP BY map_id)
USING (map_id)
