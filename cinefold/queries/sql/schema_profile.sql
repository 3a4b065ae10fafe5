WITH counts AS (
    SELECT 'film_metadata' AS table_name, *, (SELECT count(*) FROM film_metadata) AS n_rows
    FROM (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM film_metadata)
        ON COLUMNS(*) INTO NAME column_name VALUE n_filled
    )
    UNION ALL
    SELECT 'ratings', *, (SELECT count(*) FROM ratings)
    FROM (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM (SELECT * REPLACE (nullif(rating, 'NaN') AS rating) FROM ratings))
        ON COLUMNS(*) INTO NAME column_name VALUE n_filled
    )
)
SELECT
    table_name,
    column_name,
    row_number() OVER (
        PARTITION BY table_name
        ORDER BY list_position(['row_no', 'user_id', 'movie_id', 'rating'], column_name) NULLS LAST, column_name
    )::INTEGER AS ordinal,
    CASE
        WHEN column_name = 'rating' THEN 'double'
        WHEN column_name = 'row_no' OR table_name = 'ratings' THEN 'bigint'
        ELSE 'string'
    END AS data_type,
    n_filled,
    n_rows - n_filled AS n_nulls
FROM counts
