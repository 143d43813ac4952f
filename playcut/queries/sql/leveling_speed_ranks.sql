-- uses: marker_gaps
SELECT role, count(*) AS n_segments, avg(slowness) AS mean_slowness, min(slowness) AS min_slowness
FROM (
    SELECT role, (rank() OVER (PARTITION BY mark ORDER BY gap_ms) - 1 + count(*) OVER (PARTITION BY mark, gap_ms) / 2)
        / count(*) OVER (PARTITION BY mark) AS slowness
    FROM marker_gaps
    WHERE kind = 'personal' AND gap_ms > 0 AND mark IS NOT NULL
)
GROUP BY role
