-- uses: film_editions, valid_ratings
WITH films AS (
    SELECT *, regexp_extract(belongs_to_collection, '''id'': ([0-9]+)', 1) AS collection_id
    FROM film_editions
    WHERE edition = 'built' AND kaggle_id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY kaggle_id)
)
SELECT
    kaggle_id,
    collection_id,
    (row_number() OVER series)::INT AS place,
    title,
    revenue,
    coalesce(n, 0) AS n_ratings,
    mean_rating,
    if(revenue > 0 AND lag(revenue) OVER series > 0, revenue / lag(revenue) OVER series, NULL) AS revenue_ratio,
    lag(mean_rating) OVER series AS previous_mean_rating
FROM films
LEFT JOIN (SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating FROM valid_ratings GROUP BY movie_id)
    ON movie_id = kaggle_id
WHERE collection_id != '' AND release_date IS NOT NULL
WINDOW series AS (PARTITION BY collection_id ORDER BY release_date, kaggle_id)
