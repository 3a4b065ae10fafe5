-- uses: scraped_pages
SELECT pos, imdb_link, imdb_id FROM scraped_pages WHERE scrape = 'base'
