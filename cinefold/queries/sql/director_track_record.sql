-- uses: film_credits, film_editions, valid_ratings
SELECT
    person,
    count(*) AS n_films,
    min(release_date) AS first_release,
    max(release_date) AS last_release,
    sum(revenue) AS total_revenue,
    coalesce(sum(n), 0)::BIGINT AS n_ratings,
    sum(total) / sum(n) AS mean_rating
FROM film_credits
JOIN (
    SELECT *
    FROM film_editions
    WHERE edition = 'built'
    QUALIFY row_no = min(row_no) OVER (PARTITION BY imdb_id)
) USING (imdb_id)
LEFT JOIN (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM valid_ratings GROUP BY movie_id)
    ON movie_id = kaggle_id
WHERE job = 'director'
GROUP BY person
