-- uses: checked_exports
SELECT row_no, budget, kaggle_id AS id, popularity FROM checked_exports WHERE row_no IS NOT NULL
