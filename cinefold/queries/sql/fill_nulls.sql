-- uses: left_enrich
SELECT row_no, kaggle_id, coalesce(COLUMNS('^rating_.*'), 0) AS "\0" FROM left_enrich
