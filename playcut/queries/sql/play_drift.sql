-- uses: stored_steps, all_segments
WITH current_steps AS (
    SELECT kind, mark, role, seg_no, split_part(unnest(seqs), '@', 2) AS code FROM all_segments WHERE mark IS NOT NULL
), sizes AS (
    SELECT kind, mark, coalesce(n_earlier, 0) AS n_earlier, coalesce(n_current, 0) AS n_current, all_earlier, all_current
    FROM (SELECT kind, mark, count(DISTINCT segment_id) AS n_earlier, count(*) AS all_earlier FROM stored_steps GROUP BY ALL)
    FULL JOIN (
        SELECT kind, mark, count(DISTINCT (role, seg_no)) AS n_current, count(*) AS all_current
        FROM current_steps GROUP BY ALL
    ) USING (kind, mark)
), counts AS (
    SELECT kind, mark, code, coalesce(earlier, 0) AS earlier, coalesce(later, 0) AS later
    FROM (SELECT kind, mark, code, count(*) AS earlier FROM stored_steps GROUP BY ALL)
    FULL JOIN (SELECT kind, mark, code, count(*) AS later FROM current_steps GROUP BY ALL) USING (kind, mark, code)
), shares AS (
    SELECT kind, mark, code, earlier / all_earlier AS p, later / all_current AS q,
        abs(later::HUGEINT * all_earlier - earlier::HUGEINT * all_current) AS gap
    FROM counts JOIN sizes USING (kind, mark)
    WHERE n_earlier > 0 AND n_current > 0
), compared AS (
    SELECT kind, mark,
        sum(if(p > 0, p * log2(2 * p / (p + q)), 0) + if(q > 0, q * log2(2 * q / (p + q)), 0)) / 2 AS divergence,
        first(code ORDER BY gap DESC, code) AS top_code, first(q - p ORDER BY gap DESC, code) AS top_change
    FROM shares GROUP BY ALL
)
SELECT kind, mark, n_earlier, n_current, divergence, top_code, top_change FROM sizes LEFT JOIN compared USING (kind, mark)
