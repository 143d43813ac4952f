-- uses: all_segments
WITH verdicts AS (
    SELECT role_id::BIGINT::VARCHAR AS role, first(is_bot ORDER BY reviewed_at DESC NULLS LAST, is_bot DESC) AS is_bot,
        count(DISTINCT is_bot) = 2 AS disputed
    FROM role_labels
    WHERE is_bot IS NOT NULL AND regexp_full_match(role_id, '[0-9]{1,12}')
    GROUP BY 1
)
SELECT *,
    (SELECT count(*) FROM all_segments s WHERE s.role = v.role AND kind = 'personal') AS n_personal_segments,
    (SELECT count(*) FROM all_segments s WHERE s.role = v.role AND kind = 'team') AS n_team_segments
FROM verdicts v
