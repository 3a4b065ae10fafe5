-- uses: film_editions, scraped_cells
SELECT
    CASE WHEN cell.kind IN ('number', 'boolean', 'object') THEN 'other' ELSE coalesce(cell.kind, 'null') END AS kind,
    entries,
    count(*) AS n_rows
FROM film_editions AS film
LEFT JOIN scraped_cells AS cell ON cell.pos = film.pos AND scrape = 'base' AND field = 'Language'
WHERE edition = 'built'
GROUP BY 1, 2
