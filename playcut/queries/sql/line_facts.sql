-- uses: extract_fields
-- Each line with its origin, its rolled-over time and its fields without the trailing empty ones.
SELECT * EXCLUDE (pieces),
    pieces[1:greatest(list_max(list_transform(pieces, lambda x, i: if(x <> '', i, 0))), (params = '')::INT)] AS fields,
    epoch_ms(
        TIMESTAMP '2016-01-01' + to_months(ts_text[6:7]::INT - 1) + to_days(ts_text[9:10]::INT - 1)
        + to_hours(ts_text[12:13]::INT) + to_minutes(ts_text[15:16]::INT) + to_seconds(ts_text[18:19]::INT)
    ) AS ts_ms
FROM (
    SELECT e.*, file_name, server_name, delivered_on, string_split(params, ',,') AS pieces
    FROM extract_fields e JOIN game_log USING (line_id)
)
