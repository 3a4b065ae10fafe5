-- uses: canonical_cells
SELECT pos, field, source_key, entries FROM canonical_cells WHERE scrape = 'base' AND source_key IS NOT NULL
