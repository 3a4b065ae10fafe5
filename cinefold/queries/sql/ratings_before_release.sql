-- uses: valid_ratings, dedup_keep_first
SELECT
    kaggle_id,
    release_date,
    min(rated_on) AS first_day,
    count(*) FILTER (rated_on < release_date) AS n_early,
    count(*) AS n_ratings
FROM valid_ratings
JOIN dedup_keep_first ON kaggle_id = movie_id
GROUP BY kaggle_id, release_date
HAVING n_early > 0
