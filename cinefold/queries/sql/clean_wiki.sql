-- uses: typed_pages
SELECT * EXCLUDE (scrape)
FROM typed_pages
WHERE scrape = 'base'
QUALIFY pos = min(pos) OVER (PARTITION BY imdb_id)
