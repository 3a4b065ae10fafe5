-- uses: metadata_history, valid_feed
SELECT
    feed_no,
    movie_id,
    rating,
    CASE
        WHEN holding.kaggle_id IS NOT NULL THEN 'listed'
        WHEN first_end <= received_at THEN 'removed'
        WHEN film.kaggle_id IS NOT NULL THEN 'not_yet'
        ELSE 'unknown'
    END AS status,
    valid_from,
    title,
    budget,
    revenue
FROM valid_feed
LEFT JOIN (SELECT kaggle_id, min(valid_to) AS first_end FROM metadata_history GROUP BY kaggle_id) AS film
    ON film.kaggle_id = movie_id
LEFT JOIN metadata_history AS holding
    ON holding.kaggle_id = movie_id
    AND coalesce(valid_from <= received_at, true)
    AND coalesce(valid_to > received_at, true)
