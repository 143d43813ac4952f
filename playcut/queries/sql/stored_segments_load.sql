WITH decoded AS (
    SELECT *, CASE WHEN json_valid(json_line) THEN json_line::JSON END AS document FROM stored_segments
), judged AS (
    SELECT *, CASE
        WHEN json_line IS NULL OR regexp_full_match(json_line, '[ \t\r\n]*') THEN 'blank'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
        WHEN (document ->> 'role') IS NULL OR (document ->> 'mark') IS NULL OR (document ->> 'seqs') IS NULL THEN 'incomplete'
        ELSE 'ok' END AS status
    FROM decoded
)
SELECT segment_id, kind, status, if(status = 'ok', document ->> 'role', NULL) AS role,
    if(status = 'ok', document ->> 'mark', NULL) AS mark,
    if(status = 'ok', from_json(document -> 'seqs', '["VARCHAR"]'), NULL) AS seqs
FROM judged
