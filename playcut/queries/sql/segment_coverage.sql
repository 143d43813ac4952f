-- uses: numbered_play
SELECT kind, role, n_markers, count(*) FILTER (seg_no = 0) AS n_before,
    count(*) FILTER (seg_no BETWEEN 1 AND n_markers - 1) AS n_kept,
    count(*) FILTER (seg_no > 0 AND seg_no = n_markers) AS n_after,
    max(ts_ms) FILTER (is_marker) AS open_since_ms
FROM numbered_play
GROUP BY kind, role, n_markers
