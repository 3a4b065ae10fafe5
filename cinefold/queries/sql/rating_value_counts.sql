-- Each film's ratings per value, over the base table alone and with the feed added.
SELECT
    with_feed,
    movie_id,
    count(*) FILTER (rating = 0.5) AS rating_0_5,
    count(*) FILTER (rating = 1.0) AS rating_1_0,
    count(*) FILTER (rating = 1.5) AS rating_1_5,
    count(*) FILTER (rating = 2.0) AS rating_2_0,
    count(*) FILTER (rating = 2.5) AS rating_2_5,
    count(*) FILTER (rating = 3.0) AS rating_3_0,
    count(*) FILTER (rating = 3.5) AS rating_3_5,
    count(*) FILTER (rating = 4.0) AS rating_4_0,
    count(*) FILTER (rating = 4.5) AS rating_4_5,
    count(*) FILTER (rating = 5.0) AS rating_5_0,
    count(*) FILTER (rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS rating_other
FROM (
    SELECT user_id, movie_id, rating, unnest([false, true]) AS with_feed FROM ratings
    UNION ALL
    SELECT user_id, movie_id, rating, true FROM rating_feed
)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT isnan(rating)
GROUP BY with_feed, movie_id
