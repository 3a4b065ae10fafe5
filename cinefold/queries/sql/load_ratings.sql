SELECT user_id, movie_id, rating, epoch_s FROM ratings
