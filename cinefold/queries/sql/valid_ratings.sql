-- uses: judged_ratings
SELECT user_id, movie_id, rating, epoch_s, rated_at::DATE AS rated_on
FROM judged_ratings
WHERE feed_no IS NULL AND reason IS NULL
