-- uses: teammate_pairs
SELECT role_a AS role, role_b AS teammate FROM teammate_pairs UNION ALL SELECT role_b, role_a FROM teammate_pairs
