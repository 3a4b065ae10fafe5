-- Each film's starting row, later versions and removals.
-- uses: dedup_keep_first, checked_exports
SELECT * EXCLUDE (row_no), false AS removed FROM dedup_keep_first
UNION ALL BY NAME
SELECT * EXCLUDE (row_no, adult, problem), adult = 'True' AS removed
FROM checked_exports
WHERE update_no IS NOT NULL AND kaggle_id IS NOT NULL AND (problem IS NULL OR adult = 'True')
