-- The rows of the base table and of the feed, with the reason if they are invalid.
SELECT
    *,
    CASE
        WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR epoch_s IS NULL THEN 'missing_field'
        WHEN rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) THEN 'off_scale'
        WHEN epoch_s NOT BETWEEN 1 AND 4102444799 THEN 'bad_time'
    END AS reason,
    CASE WHEN reason IS NULL THEN make_timestamp(epoch_s * 1000000) END AS rated_at
FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM rating_feed)
