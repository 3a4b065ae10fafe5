-- uses: clean_wiki, clean_metadata
SELECT
    coalesce(page.imdb_id, film.imdb_id) AS imdb_id,
    count(pos) > 0 AS in_wiki,
    count(row_no) AS metadata_rows,
    count(DISTINCT kaggle_id) AS film_ids,
    CASE
        WHEN metadata_rows = 0 THEN 'wiki_only'
        WHEN NOT in_wiki THEN 'metadata_only'
        WHEN metadata_rows = 1 THEN 'matched'
        ELSE 'multiplied'
    END AS status
FROM clean_wiki AS page
FULL JOIN clean_metadata AS film ON page.imdb_id IS NOT DISTINCT FROM film.imdb_id
GROUP BY 1
