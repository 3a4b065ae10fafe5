-- uses: clean_metadata, build_movies
SELECT
    movie_id,
    count(*) AS n_rows,
    count(DISTINCT user_id) AS n_users,
    if(movie_id IN (SELECT kaggle_id FROM clean_metadata), 'unmatched', 'unknown') AS reason
FROM ratings
ANTI JOIN build_movies ON movie_id = kaggle_id
WHERE movie_id IS NOT NULL
GROUP BY movie_id
