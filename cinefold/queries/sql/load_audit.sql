SELECT 'ratings' AS target, count(*) AS rows_loaded FROM ratings
UNION ALL
SELECT 'ratings', count(*) FROM rating_feed
