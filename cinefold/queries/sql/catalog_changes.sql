-- uses: film_cells
SELECT
    kaggle_id,
    CASE WHEN a.edition IS NULL THEN 'added' WHEN b.edition IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    coalesce(list(column_name ORDER BY column_name) FILTER (a.edition != b.edition), []) AS changed_columns,
    if(b.edition IS NULL, a.title, b.title) AS title
FROM (SELECT * FROM film_cells WHERE edition = 'starting') AS a
FULL JOIN (SELECT * FROM film_cells WHERE edition = 'refreshed') AS b USING (kaggle_id, column_name)
WHERE column_name != 'video'
    AND CASE
        WHEN a.type = 'DOUBLE' AND b.type = 'DOUBLE'
        THEN abs(a.content::DOUBLE - b.content::DOUBLE) > 1e-12 * abs(a.content::DOUBLE)
        ELSE a.content IS DISTINCT FROM b.content
    END
GROUP BY 1, 2, 4
