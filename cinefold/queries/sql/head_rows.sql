SELECT * FROM rating_feed ORDER BY feed_no LIMIT 5
