-- The exact overlap of every two films that share a user, in both directions.
-- uses: current_ratings
WITH sized AS (SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS n FROM current_ratings)
SELECT
    a.movie_id,
    b.movie_id AS other_id,
    a.n AS n_users,
    b.n AS other_users,
    count(*) AS shared_users,
    count(*) / (a.n + b.n - count(*)) AS overlap
FROM sized AS a
JOIN sized AS b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
GROUP BY 1, 2, 3, 4
