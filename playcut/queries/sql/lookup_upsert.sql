-- uses: lookup_positions
WITH latest AS (
    SELECT code, change_kind, list_sort(positions) AS positions
    FROM lookup_changes
    WHERE regexp_full_match(code, '[0-9]{7}')
        AND (change_kind = 'drop' OR change_kind = 'set' AND len(positions) > 0 AND list_count(positions) = len(positions))
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT code, positions, 'unchanged' AS status FROM lookup_positions ANTI JOIN latest USING (code)
UNION ALL
SELECT code, latest.positions,
    CASE WHEN p.positions IS NULL THEN 'inserted' WHEN p.positions = latest.positions THEN 'unchanged' ELSE 'updated' END
FROM latest LEFT JOIN lookup_positions p USING (code)
WHERE change_kind = 'set'
