-- uses: scraped_cells
SELECT pos, field, if(cell.kind IN ('string', 'list'), cell.kind, 'other') AS kind, entries
FROM scraped_cells AS cell
WHERE scrape = 'base' AND cell.kind != 'null'
