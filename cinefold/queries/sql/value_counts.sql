-- uses: build_movies
SELECT
    column_name,
    text_value,
    count(*) AS n_rows,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text_value NULLS LAST) AS place
FROM (
    SELECT 'adult' AS column_name, adult AS text_value FROM film_metadata WHERE adult IS NOT NULL
    UNION ALL
    SELECT 'video', video FROM film_metadata WHERE adult = 'False' AND video IS NOT NULL
    UNION ALL
    SELECT 'original_language', original_language FROM build_movies
)
GROUP BY column_name, text_value
