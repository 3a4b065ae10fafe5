-- uses: scraped_pages
SELECT pos, imdb_id, url, title, count(*) OVER (PARTITION BY imdb_id) AS copies
FROM scraped_pages
WHERE scrape = 'base' AND is_film
QUALIFY pos = min(pos) OVER (PARTITION BY imdb_id)
