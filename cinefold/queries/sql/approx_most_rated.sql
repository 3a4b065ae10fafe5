SELECT movie_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM ratings
WHERE movie_id IS NOT NULL
GROUP BY movie_id
QUALIFY 1000 * approx_rows >= total_rows
