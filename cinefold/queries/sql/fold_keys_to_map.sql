-- uses: scraped_pages, canonical_cells
SELECT pos, imdb_id, field AS alt_key, text AS alt_title
FROM scraped_pages
JOIN canonical_cells USING (scrape, pos)
WHERE scrape = 'base' AND is_film AND is_alt_title
