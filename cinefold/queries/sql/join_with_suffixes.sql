-- uses: clean_wiki, clean_metadata
SELECT
    page.* RENAME (title AS title_wiki, budget AS budget_wiki, release_date AS release_date_wiki),
    film.* EXCLUDE (imdb_id)
        RENAME (title AS title_kaggle, budget AS budget_kaggle, release_date AS release_date_kaggle)
FROM clean_wiki AS page
JOIN clean_metadata AS film ON page.imdb_id IS NOT DISTINCT FROM film.imdb_id
