-- uses: film_editions
SELECT * EXCLUDE (edition, row_no, pos, video) FROM film_editions WHERE edition = 'built'
