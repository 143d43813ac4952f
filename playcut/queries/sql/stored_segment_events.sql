-- uses: stored_segments_load
SELECT segment_id, event_no::INT AS event_no, kind, role, mark, parts.ts::BIGINT AS ts_ms, parts.code AS code, parts.params AS params
FROM (
    SELECT *, CASE WHEN regexp_matches(element, '^[0-9]{1,18}@[0-9]{7}@')
        THEN regexp_extract(element, '(?s)^([0-9]+)@([0-9]+)@(.*)', ['ts', 'code', 'params']) END AS parts
    FROM (
        SELECT segment_id, kind, role, mark, unnest(seqs) AS element, generate_subscripts(seqs, 1) AS event_no
        FROM stored_segments_load WHERE status = 'ok'
    )
)
