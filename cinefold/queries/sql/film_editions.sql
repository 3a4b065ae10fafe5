-- The film table as first built, from one starting row per film, and after all updates.
-- uses: clean_wiki, upsert_wiki, clean_metadata, dedup_keep_first, upsert_metadata
SELECT
    film.edition, row_no, pos, video,
    film.imdb_id, kaggle_id, film.title, original_title, tagline, belongs_to_collection,
    url AS wikipedia_url,
    imdb_link,
    if(film.runtime = 0, running_time, film.runtime) AS runtime,
    if(film.budget = 0, page.budget, film.budget) AS budget,
    if(film.revenue = 0, box_office, film.revenue) AS revenue,
    film.release_date, popularity, vote_average, vote_count, genres, original_language, overview,
    spoken_languages, country, production_companies, production_countries, distributor, producers,
    director, starring, cinematography, editors, writers, composers, based_on
FROM (
    SELECT *, unnest(['built', 'starting']) AS edition FROM clean_wiki
    UNION ALL BY NAME
    SELECT *, 'refreshed' AS edition FROM upsert_wiki
) AS page
JOIN (
    SELECT *, 'built' AS edition FROM clean_metadata
    UNION ALL BY NAME
    SELECT *, 'starting' AS edition FROM dedup_keep_first
    UNION ALL BY NAME
    SELECT *, 'refreshed' AS edition FROM upsert_metadata
) AS film ON page.edition = film.edition AND page.imdb_id IS NOT DISTINCT FROM film.imdb_id
WHERE (page.release_date > DATE '1996-01-01' AND film.release_date < DATE '1965-01-01') IS NOT TRUE
