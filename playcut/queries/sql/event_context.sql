-- uses: event_facts
SELECT e.line_id, e.pos, e.role, g.grade, if(m.is_enter OR m.seq_no = e.seq_no, m.map_code, NULL) AS map_code
FROM event_facts e
ASOF LEFT JOIN (SELECT * FROM event_facts WHERE code = '5300125' OR is_first_enter) g ON g.role = e.role AND e.seq_no >= g.seq_no
ASOF LEFT JOIN (SELECT * FROM event_facts WHERE map_code IS NOT NULL) m ON m.role = e.role AND e.seq_no >= m.seq_no
