-- uses: film_editions, film_cells
SELECT column_name, count(DISTINCT content) = 1 AS is_constant
FROM (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (edition, row_no, pos))) FROM film_editions)
    ON COLUMNS(*) INTO NAME column_name VALUE n
)
LEFT JOIN (SELECT * FROM film_cells WHERE edition = 'built') USING (column_name)
GROUP BY column_name
