-- uses: judged_ratings
SELECT user_id, movie_id, rating, epoch_s, reason FROM judged_ratings WHERE feed_no IS NULL AND reason IS NOT NULL
