-- uses: valid_events
SELECT * FROM valid_events ORDER BY line_id, pos LIMIT 10
