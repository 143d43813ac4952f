-- uses: marker_gaps
SELECT kind, mark, count(*) AS n_segments, count(DISTINCT role) AS n_roles,
    avg(gap_events) AS mean_events, max(gap_events) AS max_events,
    list_sort(list(gap_ms))[(count(*) + 1) // 2] AS p50_ms, list_sort(list(gap_ms))[(9 * count(*) + 9) // 10] AS p90_ms
FROM marker_gaps
WHERE gap_ms IS NOT NULL AND mark IS NOT NULL
GROUP BY kind, mark
