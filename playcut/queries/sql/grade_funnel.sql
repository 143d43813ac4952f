-- uses: event_facts
WITH tops AS (
    SELECT greatest(1, max(CASE WHEN code = '5300125' AND regexp_full_match(grade, '[0-9]{1,3}') THEN grade::INT END)) AS top
    FROM event_facts GROUP BY role HAVING bool_or(is_first_enter)
)
SELECT grade::INT AS grade, count(*) FILTER (top = grade) AS n_stopped, count(*) AS n_reached,
    count(*) / (SELECT count(*) FROM tops) AS reached_share
FROM (SELECT top, unnest(generate_series(1, top)) AS grade FROM tops)
GROUP BY grade
