-- uses: scraped_pages, canonical_cells
WITH films AS (
    SELECT *, if(scrape = 'base', 1, 2) AS delivery
    FROM scraped_pages
    WHERE is_film
    QUALIFY pos = min(pos) OVER (PARTITION BY scrape, imdb_id)
),
cells AS (
    SELECT DISTINCT
        delivery,
        pos,
        if(is_alt_title, 'alt_titles', cell.field) AS field,
        if(cell.kind IN ('string', 'list') AND NOT is_alt_title, cell.kind, 'other') AS kind,
        if(is_alt_title, NULL, cell.entries) AS entries
    FROM canonical_cells AS cell
    JOIN films USING (scrape, pos)
    WHERE (is_alt_title OR cell.kind != 'null') AND cell.field NOT IN (
        'imdb_id', 'url', 'title', 'imdb_link', 'Box office', 'Budget', 'Release date', 'Running time',
        'Language', 'Production company(s)', 'Country', 'Distributor', 'Producer(s)', 'Director', 'Starring',
        'Cinematography', 'Editor(s)', 'Writer(s)', 'Composer(s)', 'Based on'
    )
),
kept AS (
    SELECT *
    FROM cells
    JOIN (SELECT delivery, count(*) AS n_rows FROM films GROUP BY delivery) USING (delivery)
    QUALIFY 10 * count(*) OVER (PARTITION BY delivery, field) > n_rows
)
SELECT delivery, pos, imdb_id, title, field, added, kind, entries
FROM (
    SELECT delivery, pos, imdb_id, title, unnest((
        SELECT list(extra) FROM (SELECT field, min(delivery) = 2 AS added FROM kept GROUP BY field) AS extra
    ), recursive := true)
    FROM films
)
LEFT JOIN kept USING (delivery, pos, field)
