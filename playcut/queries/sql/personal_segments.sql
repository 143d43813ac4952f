-- uses: all_segments
SELECT role, seg_no, mark, seqs FROM all_segments WHERE kind = 'personal'
