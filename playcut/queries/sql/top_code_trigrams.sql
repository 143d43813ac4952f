-- uses: stored_steps
SELECT kind, mark, (row_number() OVER (PARTITION BY kind, mark ORDER BY n_segments DESC, n_occurrences DESC, trigram))::INT AS place,
    trigram, n_segments, n_occurrences
FROM (
    SELECT kind, mark, code || '>' || next_code || '>' || third_code AS trigram,
        count(DISTINCT segment_id) AS n_segments, count(*) AS n_occurrences
    FROM stored_steps WHERE third_code IS NOT NULL GROUP BY 1, 2, 3
)
QUALIFY place <= 10
