-- uses: typed_pages, clean_metadata
WITH named AS (
    SELECT
        *,
        title.regexp_replace('\([^()]*\)', '', 'g').regexp_replace('[^A-Za-z0-9]', '', 'g').lower() AS name,
        year(release_date) AS year
    FROM (
        SELECT pos, title, release_date FROM typed_pages WHERE scrape = 'base' AND imdb_id IS NULL
        UNION ALL BY NAME
        SELECT row_no, kaggle_id, title, release_date FROM clean_metadata
    )
)
SELECT page.pos, film.row_no, film.kaggle_id, levenshtein(page.name, film.name)::INTEGER AS edit_distance
FROM (SELECT * FROM named WHERE pos IS NOT NULL) AS page
LEFT JOIN (SELECT * FROM named WHERE row_no IS NOT NULL AND name != '') AS film
    ON film.year BETWEEN page.year - 1 AND page.year + 1
    AND page.name != ''
    AND levenshtein(page.name, film.name) <= 2
QUALIFY row_number() OVER (
    PARTITION BY page.pos ORDER BY edit_distance, abs(page.year - film.year), film.row_no
) = 1
