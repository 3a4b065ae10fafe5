-- uses: group_count
WITH counts AS (SELECT * FROM group_count WHERE isfinite(rating))
SELECT movie_id, 'rating_' || if(rating = 0, '0.0', rating::VARCHAR) AS column_name, count AS n_ratings
FROM (
    SELECT movie_id, unnest((SELECT list(DISTINCT rating) FROM counts)) AS rating
    FROM (SELECT DISTINCT movie_id FROM counts)
)
LEFT JOIN counts USING (movie_id, rating)
