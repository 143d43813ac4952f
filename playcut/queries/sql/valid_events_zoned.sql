-- uses: valid_events
-- New York keeps daylight time from the second Sunday of March to the first of November.
WITH dated AS (
    SELECT *, epoch_ms(ts_ms) AS wall, make_date(year(wall), 3, 14) AS march, make_date(year(wall), 11, 7) AS november
    FROM valid_events
)
SELECT line_id, pos, role,
    ts_ms + 3600000 * if(
        wall >= march - dayofweek(march)::INT + INTERVAL 3 HOUR AND wall < november - dayofweek(november)::INT + INTERVAL 1 HOUR, 4, 5
    ) AS ts_ms
FROM dated
