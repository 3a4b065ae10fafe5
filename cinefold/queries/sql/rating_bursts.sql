-- uses: valid_ratings
WITH days AS (
    SELECT movie_id, rated_on, count(*) AS n_ratings, avg(rating) AS mean_rating, count(*) FILTER (once) AS n_one_off
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) = 1 AS once FROM valid_ratings)
    GROUP BY movie_id, rated_on
    HAVING n_ratings >= 20
)
SELECT days.movie_id, days.rated_on, n_ratings, count(earlier.rating) AS n_before, mean_rating, n_one_off
FROM days
LEFT JOIN valid_ratings AS earlier
    ON earlier.movie_id = days.movie_id AND days.rated_on - earlier.rated_on BETWEEN 1 AND 28
GROUP BY ALL
HAVING 28 * n_ratings >= 10 * n_before
