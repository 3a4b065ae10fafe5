-- Odd steps set the offsets of films, even steps those of users.
-- uses: current_ratings
WITH RECURSIVE centred AS (SELECT *, avg(rating) OVER () AS mean FROM current_ratings),
arcs AS (
    SELECT 0 AS side, user_id AS id, movie_id AS other, rating - mean AS residual, 25 AS damping FROM centred
    UNION ALL
    SELECT 1, movie_id, user_id, rating - mean, 10 FROM centred
),
offsets (step, side, id, shift) AS (
    SELECT DISTINCT 0, 0, user_id, 0::DOUBLE FROM centred
    UNION ALL
    SELECT step + 1, 1 - side, other, sum(residual - shift) / (count(*) + damping)
    FROM offsets
    JOIN arcs USING (side, id)
    WHERE step < 19
    GROUP BY step, side, other, damping
)
SELECT movie_id, count(*) AS n_users, avg(rating) AS mean_rating, max(mean + shift) AS adjusted_rating
FROM centred
JOIN offsets ON id = movie_id AND step = 19
GROUP BY movie_id
