-- uses: checked_exports
SELECT * EXCLUDE (update_no, exported_at, adult, problem)
FROM checked_exports
WHERE row_no IS NOT NULL AND problem IS NULL
