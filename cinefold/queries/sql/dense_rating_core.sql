-- uses: current_ratings
WITH RECURSIVE peeled (user_id, movie_id, settled) AS (
    SELECT user_id, movie_id, false FROM current_ratings
    UNION ALL
    SELECT user_id, movie_id, bool_and(strong) OVER ()
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY movie_id)) >= 10 AS strong
        FROM peeled
        WHERE NOT settled
    )
    QUALIFY strong
)
SELECT kind, member_id, count(*) AS degree
FROM (SELECT unnest(['user', 'film']) AS kind, unnest([user_id, movie_id]) AS member_id FROM peeled WHERE settled)
GROUP BY kind, member_id
