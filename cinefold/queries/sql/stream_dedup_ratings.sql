-- uses: valid_feed, dedup_keep_first
SELECT DISTINCT user_id, movie_id, rating, epoch_s, title
FROM valid_feed
LEFT JOIN dedup_keep_first ON kaggle_id = movie_id
