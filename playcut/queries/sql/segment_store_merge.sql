-- uses: stored_segments_load, all_segments
SELECT kind, role, count(*) FILTER (is_earlier) AS n_earlier, count(*) FILTER (NOT is_earlier) AS n_new, sum(len(seqs))::BIGINT AS n_events
FROM (
    SELECT kind, role, mark, seqs, bool_or(is_earlier) AS is_earlier
    FROM (
        SELECT kind, role, mark, seqs, true AS is_earlier FROM stored_segments_load WHERE status = 'ok'
        UNION ALL SELECT kind, role, mark, seqs, false FROM all_segments
    )
    GROUP BY kind, role, mark, seqs
)
GROUP BY kind, role
