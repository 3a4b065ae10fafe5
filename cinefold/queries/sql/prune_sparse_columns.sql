-- uses: scraped_pages, canonical_cells, select_film_records
SELECT *, 10 * n_nulls < 9 * n_rows AS kept
FROM (
    SELECT
        column_name,
        (SELECT count(*) FROM select_film_records) AS n_rows,
        (SELECT count(*) FROM select_film_records)
            - count(DISTINCT pos) FILTER (filled AND copies IS NOT NULL) AS n_nulls
    FROM (
        SELECT pos, if(is_alt_title, 'alt_titles', field) AS column_name, is_alt_title OR kind != 'null' AS filled
        FROM canonical_cells
        JOIN scraped_pages USING (scrape, pos)
        WHERE scrape = 'base' AND is_film AND field != 'imdb_id'
        UNION ALL
        SELECT pos, 'imdb_id', imdb_id IS NOT NULL FROM select_film_records
        UNION ALL
        SELECT NULL, 'imdb_id', false
    )
    LEFT JOIN select_film_records USING (pos)
    GROUP BY column_name
)
