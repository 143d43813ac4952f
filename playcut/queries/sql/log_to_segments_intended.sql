-- uses: corrected_play
SELECT kind, role, seg_no, max(mark) FILTER (is_marker) AS mark, list(event_text ORDER BY ts_ms, line_id, pos) AS seqs
FROM (
    SELECT *, count(*) FILTER (is_marker) OVER (PARTITION BY role, kind ORDER BY ts_ms, line_id, pos) AS seg_no,
        count(*) FILTER (is_marker) OVER (PARTITION BY role, kind) AS n_markers
    FROM corrected_play
)
WHERE seg_no BETWEEN 1 AND n_markers - 1
GROUP BY kind, role, seg_no
