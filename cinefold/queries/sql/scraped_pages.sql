-- One row per object: its plain strings, its title id and whether it describes a film.
-- uses: scraped_objects, scraped_cells
SELECT *, nullif(regexp_extract(imdb_link, 'tt[0-9]{7}'), '') AS imdb_id
FROM (
    SELECT
        scrape,
        pos,
        max(text) FILTER (field = 'url' AND kind = 'string') AS url,
        max(text) FILTER (field = 'title' AND kind = 'string') AS title,
        max(text) FILTER (field = 'imdb_link' AND kind = 'string') AS imdb_link,
        bool_or(field IN ('Director', 'Directed by'))
            AND bool_or(field = 'imdb_link')
            AND NOT bool_or(field = 'No. of episodes') AS is_film
    FROM scraped_objects
    LEFT JOIN scraped_cells USING (scrape, pos)
    GROUP BY scrape, pos
)
