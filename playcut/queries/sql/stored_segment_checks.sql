-- uses: stored_segments_load, stored_steps
WITH judged AS (
    SELECT *, string_split(rtrim(params, ','), ',')[if(kind = 'team', 14, 3)] AS own_mark,
        if(kind = 'team', code = '5300055', code = '5300125'
            OR code = '5300055' AND regexp_full_match(split_part(params, '@', 1), '[\x00-\x20]*1[\x00-\x20]*')) AS is_marker
    FROM stored_steps
), segments AS (
    SELECT segment_id, len(seqs) AS n_elements, min(segment_id) OVER (PARTITION BY kind, role, mark, seqs) AS original
    FROM stored_segments_load WHERE status = 'ok'
)
SELECT segment_id, count(code)::INT AS n_events, (n_elements - count(code))::INT AS n_malformed,
    count(*) FILTER (next_ms < ts_ms) = 0 AS in_order, (count(*) FILTER (is_marker))::INT AS n_markers,
    count(*) FILTER (step_no = 1 AND is_marker) = 1 AS starts_with_marker,
    count(*) FILTER (step_no = 1 AND own_mark = mark) = 1 AS mark_matches, nullif(original, segment_id) AS repeat_of
FROM segments LEFT JOIN judged USING (segment_id)
GROUP BY segment_id, n_elements, original
