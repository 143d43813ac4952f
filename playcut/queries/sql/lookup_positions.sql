SELECT pieces[1] AS code, list_sort(list(pieces[2]::INT)) AS positions
FROM (SELECT string_split(entry, ',') AS pieces FROM operation_lookup)
WHERE regexp_full_match(pieces[2], '[+-]?[0-9]+') AND try_cast(pieces[2] AS INT) IS NOT NULL
GROUP BY 1
