-- uses: scraped_pages
SELECT pos, title FROM scraped_pages WHERE scrape = 'base' AND is_film
