-- uses: valid_ratings
SELECT *
FROM valid_ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_s DESC, rating DESC) = 1
