-- uses: build_movies
SELECT
    imdb_id, kaggle_id, title, overview, budget, release_date, starring,
    (SELECT count(*) FROM ratings WHERE movie_id = kaggle_id) AS stored_ratings
FROM build_movies
