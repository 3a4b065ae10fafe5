-- uses: checked_exports
SELECT row_no, release_date FROM checked_exports WHERE row_no IS NOT NULL
