-- uses: valid_feed
SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id)::INTEGER AS place,
    movie_id,
    count(*) AS n_ratings,
    avg(rating) AS mean_rating
FROM (SELECT *, rated_on - unnest(range(7))::INTEGER AS window_start FROM valid_feed WHERE NOT late)
GROUP BY window_start, movie_id
QUALIFY place <= 10
