-- uses: current_ratings
SELECT
    movie_id,
    count(*) AS n_users,
    avg(rating) AS mean_rating,
    stddev_samp(rating) AS std_rating,
    median(rating) AS median_rating,
    min(rated_on) AS first_day,
    max(rated_on) AS last_day
FROM current_ratings
GROUP BY movie_id
