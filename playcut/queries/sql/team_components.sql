-- uses: teammate_links
-- Only a role smaller than all its teammates can name a component, so the search starts from those.
WITH RECURSIVE reach (role, origin) AS (
    SELECT role, role FROM teammate_links GROUP BY role HAVING role < min(teammate)
    UNION
    SELECT teammate, origin FROM reach JOIN teammate_links USING (role) WHERE teammate > origin
)
SELECT *, count(*) OVER (PARTITION BY component) AS n_roles FROM (SELECT role, min(origin) AS component FROM reach GROUP BY role)
