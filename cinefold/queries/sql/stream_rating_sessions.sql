-- uses: valid_feed
SELECT user_id, min(epoch_s) AS first_s, max(epoch_s) AS last_s, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM (
    SELECT *, count(*) FILTER (silence > 1800) OVER (PARTITION BY user_id ORDER BY epoch_s) AS sitting
    FROM (SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) AS silence FROM valid_feed)
)
GROUP BY user_id, sitting
