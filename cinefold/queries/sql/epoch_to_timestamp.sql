SELECT
    user_id,
    movie_id,
    rating,
    CASE WHEN epoch_s BETWEEN -9223372036 AND 9223372036 THEN make_timestamp(epoch_s * 1000000) END AS rated_at
FROM ratings
