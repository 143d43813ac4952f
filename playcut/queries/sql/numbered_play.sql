-- uses: play_events
-- Each event with its place and the markers passed, within its role and kind of play.
SELECT *, row_number() OVER in_order AS event_no,
    count(*) FILTER (is_marker) OVER in_order AS seg_no,
    count(*) FILTER (is_marker) OVER (PARTITION BY role, kind) AS n_markers
FROM play_events
WINDOW in_order AS (PARTITION BY role, kind ORDER BY seq_no)
