-- uses: line_facts, parsed_records
WITH judged AS (
    SELECT *, line_id IN (SELECT line_id FROM parsed_records WHERE errs IS NOT NULL) AS is_invalid,
        line_id > min(line_id) OVER (PARTITION BY line) AS is_repeat,
        lag(ts_ms) OVER (PARTITION BY file_name, ts_ms IS NULL ORDER BY line_id) AS previous_ms
    FROM line_facts
)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_invalid) AS n_invalid,
    count(ts_ms) FILTER (is_repeat) AS n_repeats,
    count(*) FILTER (epoch_ms(ts_ms)::DATE < delivered_on) AS n_late,
    count(*) FILTER (ts_ms < previous_ms) AS n_backward,
    min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
FROM judged
GROUP BY file_name
