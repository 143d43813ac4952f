-- uses: parsed_records
SELECT errs, code, count(*) AS n_records, count(DISTINCT line_id) AS n_lines,
    count(*) - count(role) AS n_bad_role, count(*) - count(ts_text) AS n_bad_time,
    count(*) - count(code) AS n_bad_code, count(*) - count(params) AS n_bad_params,
    min(line_id) AS first_line_id, count(*) / (SELECT count(*) FROM parsed_records) AS share
FROM parsed_records
WHERE errs IS NOT NULL
GROUP BY errs, code
