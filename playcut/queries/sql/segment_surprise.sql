-- uses: stored_steps
WITH scored AS (
    SELECT segment_id,
        -log2((count(*) OVER (PARTITION BY kind, code, next_code) + 1) / (count(*) OVER (PARTITION BY kind, code) + n_codes)) AS bits
    FROM stored_steps JOIN (SELECT kind, count(DISTINCT code) AS n_codes FROM stored_steps GROUP BY kind) USING (kind)
    WHERE next_code IS NOT NULL
)
SELECT segment_id, count(*)::INT AS n_transitions, avg(bits) AS mean_bits, max(bits) AS max_bits FROM scored GROUP BY segment_id
