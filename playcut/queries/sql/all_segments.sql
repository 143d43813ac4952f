-- uses: numbered_play
SELECT kind, role, seg_no, max(mark) FILTER (is_marker) AS mark, list(event_text ORDER BY seq_no) AS seqs
FROM numbered_play
WHERE seg_no BETWEEN 1 AND n_markers - 1
GROUP BY kind, role, seg_no
