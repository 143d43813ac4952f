WITH placed AS (
    SELECT user_id, event_id, event_type IS NOT DISTINCT FROM 'signup' AS is_marker,
        row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type IS DISTINCT FROM 'signup') AS place
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_marker) OVER (PARTITION BY user_id ORDER BY place) AS seg_no,
        count(*) FILTER (is_marker) OVER (PARTITION BY user_id) AS n_markers
    FROM placed
)
SELECT user_id, seg_no, max(event_id) FILTER (is_marker) AS mark, list(event_id ORDER BY place) AS event_ids
FROM numbered
WHERE seg_no BETWEEN 1 AND n_markers - 1
GROUP BY user_id, seg_no
