-- uses: event_facts
SELECT seq_no, role, line_id, file_name, gap_ms, event_text
FROM event_facts
WHERE role = (SELECT role FROM event_facts ORDER BY line_id DESC, pos DESC LIMIT 1)
