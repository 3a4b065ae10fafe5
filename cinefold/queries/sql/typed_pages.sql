-- Every film record of both scrapes with its typed columns.
-- uses: scraped_pages, canonical_cells, money_values, date_values, duration_values
SELECT
    scrape, pos, imdb_id, url, title, imdb_link, box_office, budget, release_date, running_time,
    lists.* EXCLUDE (scrape, pos)
FROM scraped_pages
JOIN (
    SELECT
        scrape,
        pos,
        max(entries) FILTER (field = 'Language') AS languages,
        max(entries) FILTER (field = 'Production company(s)') AS companies,
        max(entries) FILTER (field = 'Country') AS country,
        max(entries) FILTER (field = 'Distributor') AS distributor,
        max(entries) FILTER (field = 'Producer(s)') AS producers,
        max(entries) FILTER (field = 'Director') AS director,
        max(entries) FILTER (field = 'Starring') AS starring,
        max(entries) FILTER (field = 'Cinematography') AS cinematography,
        max(entries) FILTER (field = 'Editor(s)') AS editors,
        max(entries) FILTER (field = 'Writer(s)') AS writers,
        max(entries) FILTER (field = 'Composer(s)') AS composers,
        max(entries) FILTER (field = 'Based on') AS based_on
    FROM canonical_cells
    GROUP BY scrape, pos
) AS lists USING (scrape, pos)
LEFT JOIN (
    SELECT
        scrape,
        pos,
        max(dollars) FILTER (field = 'Box office') AS box_office,
        max(dollars) FILTER (field = 'Budget') AS budget
    FROM money_values
    WHERE tidied
    GROUP BY scrape, pos
) USING (scrape, pos)
LEFT JOIN (SELECT scrape, pos, day AS release_date FROM date_values WHERE NOT corrected) USING (scrape, pos)
LEFT JOIN (SELECT scrape, pos, plain_minutes AS running_time FROM duration_values) USING (scrape, pos)
WHERE is_film
