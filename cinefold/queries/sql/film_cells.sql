-- Every cell of every edition of the film table, as JSON text.
-- uses: film_editions
SELECT edition, kaggle_id, title, cell.key AS column_name, cell.type, cell.value::VARCHAR AS content
FROM (SELECT edition, kaggle_id, title, to_json(film) AS cells FROM film_editions AS film), json_each(cells) AS cell
WHERE cell.key NOT IN ('edition', 'row_no', 'pos')
