-- uses: scopes_with_maps
SELECT role, scope_no, start_ms, end_ms FROM scopes_with_maps
