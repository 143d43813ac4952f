-- uses: numbered_play
SELECT kind, role, seg_no AS marker_no, event_no, mark, ts_ms,
    lead(event_no) OVER in_order - event_no AS gap_events, lead(ts_ms) OVER in_order - ts_ms AS gap_ms
FROM numbered_play
WHERE is_marker
WINDOW in_order AS (PARTITION BY role, kind ORDER BY seq_no)
