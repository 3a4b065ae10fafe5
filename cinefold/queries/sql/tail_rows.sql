SELECT * FROM (SELECT * FROM rating_feed ORDER BY feed_no DESC LIMIT 5) ORDER BY feed_no
