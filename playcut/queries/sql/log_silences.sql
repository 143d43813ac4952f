-- uses: line_facts
SELECT server_name, lag(ts_ms) OVER (PARTITION BY server_name ORDER BY ts_ms) AS start_ms, ts_ms AS end_ms
FROM line_facts
WHERE ts_ms IS NOT NULL
QUALIFY end_ms - start_ms > 3600000
