-- uses: valid_feed
SELECT
    movie_id,
    rated_on,
    count(*) FILTER (NOT late) AS n_on_time,
    avg(rating) FILTER (NOT late) AS mean_rating,
    count(*) FILTER (late) AS n_late
FROM valid_feed
GROUP BY movie_id, rated_on
