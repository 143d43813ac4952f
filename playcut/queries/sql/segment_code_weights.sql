-- uses: stored_steps
WITH bags AS (
    SELECT segment_id, kind, code, count(*) AS n_events, count(*) / sum(count(*)) OVER (PARTITION BY segment_id) AS share
    FROM stored_steps GROUP BY segment_id, kind, code
)
SELECT segment_id, code, n_events, share, share * ln(n_segments / count(*) OVER (PARTITION BY kind, code)) AS weight
FROM bags JOIN (SELECT kind, count(DISTINCT segment_id) AS n_segments FROM bags GROUP BY kind) USING (kind)
