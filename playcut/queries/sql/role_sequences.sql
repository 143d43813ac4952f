-- uses: event_facts
SELECT role, seq_no, count(*) OVER (PARTITION BY role) AS n_events, line_id, pos, event_text FROM event_facts
