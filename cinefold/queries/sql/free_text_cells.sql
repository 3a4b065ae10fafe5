-- The money, date and running time cells of the first record of each film.
-- uses: canonical_cells, select_film_records
SELECT pos, field, kind, n_elements, text
FROM canonical_cells
SEMI JOIN select_film_records USING (pos)
WHERE scrape = 'base' AND field IN ('Box office', 'Budget', 'Release date', 'Running time')
