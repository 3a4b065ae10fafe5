-- uses: scraped_cells
SELECT pos, regexp_replace(cell.text, '\[\d+\][\s\v\x85\pZ]*', '', 'g') AS text
FROM scraped_cells AS cell
WHERE scrape = 'base' AND field = 'Budget' AND cell.text IS NOT NULL
