-- uses: append_table, build_movies
SELECT append_table.*, title, release_date
FROM append_table
LEFT JOIN build_movies ON kaggle_id = movie_id
