-- uses: rating_value_counts
SELECT * EXCLUDE (with_feed) FROM rating_value_counts WHERE with_feed
