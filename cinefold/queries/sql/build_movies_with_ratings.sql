-- uses: build_movies, rating_value_counts
SELECT film.*, coalesce(COLUMNS('^rating_.*'), 0) AS "\0"
FROM build_movies AS film
LEFT JOIN rating_value_counts ON kaggle_id = movie_id AND NOT with_feed
