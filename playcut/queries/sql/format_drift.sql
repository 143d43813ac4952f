-- uses: line_facts
WITH counts AS (
    SELECT *, sum(n) OVER (PARTITION BY code, n_fields) AS n_overall
    FROM (
        SELECT server_name, epoch_ms(ts_ms)::DATE AS log_date, code, len(fields)::INT AS n_fields, count(*) AS n
        FROM line_facts WHERE params IS NOT NULL AND ts_ms IS NOT NULL GROUP BY ALL
    )
)
SELECT server_name, log_date, code, usual_fields, first(n_fields ORDER BY n DESC, n_fields) AS seen_fields,
    sum(n)::BIGINT AS n_lines, sum(if(n_fields = usual_fields, 0, n))::BIGINT AS n_unusual
FROM counts
JOIN (SELECT code, first(n_fields ORDER BY n_overall DESC, n_fields) AS usual_fields FROM counts GROUP BY code) USING (code)
GROUP BY server_name, log_date, code, usual_fields
HAVING 2 * n_unusual > n_lines
