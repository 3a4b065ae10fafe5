-- uses: metadata_versions
SELECT * EXCLUDE (removed, update_no)
FROM metadata_versions
QUALIFY row_number() OVER (PARTITION BY kaggle_id ORDER BY exported_at DESC NULLS LAST, update_no DESC) = 1
    AND NOT removed
