-- uses: clean_metadata, rating_value_counts
SELECT row_no, kaggle_id, COLUMNS('^rating_.*')
FROM clean_metadata
LEFT JOIN rating_value_counts ON kaggle_id = movie_id AND NOT with_feed
