-- uses: event_facts
SELECT role, seg_no, first(grade ORDER BY seq_no) AS mark, seg_no < max(n_markers) AS closed, list(event_text ORDER BY seq_no) AS seqs
FROM (
    SELECT *, count(*) FILTER (code = '5300010' OR is_first_enter) OVER (PARTITION BY role ORDER BY seq_no) AS seg_no,
        count(*) FILTER (code = '5300010' OR is_first_enter) OVER (PARTITION BY role) AS n_markers
    FROM event_facts
)
WHERE seg_no > 0
GROUP BY role, seg_no
