-- uses: stored_steps
SELECT kind, code AS from_code, next_code AS to_code, count(*) AS n_transitions, count(DISTINCT role) AS n_roles,
    count(*) / sum(count(*)) OVER (PARTITION BY kind, code) AS probability
FROM stored_steps
WHERE next_code IS NOT NULL
GROUP BY kind, code, next_code
