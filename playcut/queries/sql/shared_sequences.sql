-- uses: stored_steps
SELECT kind, codes, count(*) AS n_segments, count(DISTINCT role) AS n_roles, count(DISTINCT mark) AS n_marks, min(segment_id) AS first_segment_id
FROM (
    SELECT segment_id, kind, role, mark, string_agg(code, '>' ORDER BY step_no) AS codes
    FROM stored_steps GROUP BY segment_id, kind, role, mark HAVING count(*) >= 8
)
GROUP BY kind, codes
HAVING count(DISTINCT role) >= 2
