-- uses: match_sources, find_conflicts
SELECT * FROM match_sources ANTI JOIN find_conflicts USING (row_no)
