-- uses: clean_metadata
SELECT *
FROM clean_metadata
WHERE kaggle_id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY kaggle_id)
