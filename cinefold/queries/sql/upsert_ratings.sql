-- uses: judged_ratings
SELECT user_id, movie_id, rating, epoch_s
FROM judged_ratings
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_s DESC, rating DESC) = 1
