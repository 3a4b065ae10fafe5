SELECT user_id, movie_id, rating, epoch_s FROM ratings
UNION ALL
SELECT user_id, movie_id, rating, epoch_s FROM rating_feed
