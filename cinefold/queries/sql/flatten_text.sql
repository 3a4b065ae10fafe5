-- uses: scraped_objects, canonical_cells
SELECT
    pos,
    max(text) FILTER (field = 'Box office') AS box_office,
    max(text) FILTER (field = 'Budget') AS budget,
    max(text) FILTER (field = 'Release date') AS release_date,
    max(text) FILTER (field = 'Running time') AS running_time
FROM scraped_objects
LEFT JOIN canonical_cells USING (scrape, pos)
WHERE scrape = 'base'
GROUP BY pos
