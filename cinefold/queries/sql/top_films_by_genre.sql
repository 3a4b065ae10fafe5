-- uses: current_ratings, metadata_bridge_tables, dedup_keep_first
SELECT
    entry AS genre,
    row_number() OVER (PARTITION BY entry ORDER BY score DESC, kaggle_id)::INTEGER AS place,
    kaggle_id,
    title,
    n_users,
    score
FROM (
    SELECT
        movie_id AS kaggle_id,
        count(*) AS n_users,
        (sum(rating) + 25 * (SELECT avg(rating) FROM current_ratings)) / (count(*) + 25) AS score
    FROM current_ratings
    GROUP BY movie_id
)
JOIN (SELECT kaggle_id, entry FROM metadata_bridge_tables WHERE field = 'genres') USING (kaggle_id)
JOIN dedup_keep_first USING (kaggle_id)
QUALIFY place <= 10
