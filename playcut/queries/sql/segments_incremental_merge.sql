-- uses: event_facts, all_segments
WITH early AS (
    SELECT * FROM event_facts WHERE delivered_on < DATE '2016-03-10'
), moves AS (
    SELECT role, is_enter, ts_ms, row_number() OVER (PARTITION BY role, is_enter ORDER BY seq_no) AS move_no,
        min(if(is_enter, ts_ms, NULL)) OVER (PARTITION BY role) > min(if(is_enter, NULL, ts_ms)) OVER (PARTITION BY role) AS leaves_first
    FROM early
    WHERE map_code IN (SELECT map_code FROM early WHERE is_enter GROUP BY 1 HAVING count(*) BETWEEN 2 AND 6)
), scopes AS (
    SELECT e.role, e.ts_ms AS start_ms, l.ts_ms AS end_ms
    FROM moves e JOIN moves l ON l.role = e.role AND l.move_no = e.move_no + if(e.leaves_first, 0, 1)
    WHERE e.is_enter AND NOT l.is_enter
), split AS (
    SELECT *, if(is_team, is_enter, code = '5300125' OR is_first_enter) AS is_marker
    FROM (SELECT *, EXISTS (SELECT 1 FROM scopes s WHERE s.role = e.role AND e.ts_ms BETWEEN start_ms AND end_ms) AS is_team FROM early e)
), numbered AS (
    SELECT *, count(*) FILTER (is_marker) OVER (PARTITION BY role, is_team ORDER BY seq_no) AS seg_no,
        count(*) FILTER (is_marker) OVER (PARTITION BY role, is_team) AS n_markers
    FROM split
), earlier AS (
    SELECT if(is_team, 'team', 'personal') AS kind, role, seg_no,
        max(if(is_team, map_id, grade)) FILTER (is_marker) AS mark, list(event_text ORDER BY seq_no) AS seqs
    FROM numbered
    WHERE seg_no BETWEEN 1 AND n_markers - 1
    GROUP BY 1, 2, 3
)
SELECT kind, role, seg_no,
    CASE WHEN o.seqs IS NULL THEN 'inserted' WHEN n.seqs IS NULL THEN 'deleted'
        WHEN o.seqs = n.seqs AND o.mark IS NOT DISTINCT FROM n.mark THEN 'unchanged' ELSE 'updated' END AS change,
    n.mark, len(n.seqs) AS n_events
FROM earlier o FULL JOIN all_segments n USING (kind, role, seg_no)
