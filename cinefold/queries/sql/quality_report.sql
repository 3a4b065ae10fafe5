-- uses: find_non_strings, find_unmatched, prune_sparse_columns, quarantine_metadata, validate_ratings
-- uses: find_mismatches, find_missing, find_conflicts, constant_columns
SELECT *, flagged = 0 AS passed
FROM (
    VALUES
        ('find_non_strings', (SELECT count(*) FROM find_non_strings)),
        ('find_unmatched', (SELECT count(*) FROM find_unmatched)),
        ('prune_sparse_columns', (SELECT count(*) FROM prune_sparse_columns WHERE NOT kept)),
        ('quarantine_metadata', (SELECT count(*) FROM quarantine_metadata)),
        ('validate_ratings', (SELECT count(*) FROM validate_ratings)),
        ('find_mismatches', (SELECT count(*) FROM find_mismatches)),
        ('find_missing', (SELECT count(*) FROM find_missing)),
        ('find_conflicts', (SELECT count(*) FROM find_conflicts)),
        ('constant_columns', (SELECT count(*) FROM constant_columns WHERE is_constant))
) AS checks (check_name, flagged)
