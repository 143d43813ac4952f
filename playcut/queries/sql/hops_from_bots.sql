-- uses: teammate_links, role_verdicts
WITH RECURSIVE paths (role, hops, nearest_bot) USING KEY (role) AS (
    SELECT role, 0, role FROM role_verdicts WHERE is_bot
    UNION ALL
    SELECT teammate, min(hops) + 1, min(nearest_bot)
    FROM paths JOIN teammate_links USING (role)
    WHERE teammate NOT IN (SELECT role FROM recurring.paths)
    GROUP BY teammate
)
SELECT * FROM paths
