-- uses: event_facts
SELECT map_code, count(*) AS n_enters, count(DISTINCT role) AS n_roles FROM event_facts WHERE is_enter GROUP BY map_code
