-- uses: stored_segment_events
-- The well-formed events of stored segments, each with the two codes after it.
SELECT *, row_number() OVER in_order AS step_no, lead(ts_ms) OVER in_order AS next_ms,
    lead(code) OVER in_order AS next_code, lead(code, 2) OVER in_order AS third_code
FROM stored_segment_events
WHERE code IS NOT NULL
WINDOW in_order AS (PARTITION BY segment_id ORDER BY event_no)
