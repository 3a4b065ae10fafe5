-- uses: current_ratings, metadata_bridge_tables
SELECT *
FROM (
    SELECT
        user_id,
        count(*) AS n_films,
        avg(rating) AS mean_rating,
        count(DISTINCT rated_on) AS active_days,
        avg(film_mean) AS crowd_mean
    FROM (SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS film_mean FROM current_ratings)
    GROUP BY user_id
)
LEFT JOIN (
    SELECT user_id, entry AS top_genre
    FROM current_ratings
    JOIN metadata_bridge_tables ON kaggle_id = movie_id AND field = 'genres'
    GROUP BY user_id, entry
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, entry) = 1
) USING (user_id)
