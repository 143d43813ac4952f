-- uses: valid_events
SELECT code, count(*) AS n_events, '(' || code || ',' || count(*) || ')' AS text_line FROM valid_events GROUP BY code
