-- uses: fallback_candidates, lookup_positions
SELECT * FROM fallback_candidates ANTI JOIN lookup_positions USING (code)
