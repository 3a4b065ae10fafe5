-- uses: typed_pages
WITH cells AS (
    SELECT pos, imdb_id, cell.key AS name, cell.type, cell.value::VARCHAR AS content
    FROM (SELECT pos, imdb_id, to_json(page) AS whole FROM typed_pages AS page WHERE scrape = 'base'),
        json_each(whole) AS cell
    WHERE cell.key != 'pos'
)
SELECT later.pos, imdb_id, kept.pos AS kept_pos, list(name ORDER BY name) AS differing_columns
FROM cells AS later
JOIN (SELECT * FROM cells QUALIFY pos = min(pos) OVER (PARTITION BY imdb_id)) AS kept USING (imdb_id, name)
WHERE CASE
    WHEN later.type = 'DOUBLE' AND kept.type = 'DOUBLE'
    THEN abs(later.content::DOUBLE - kept.content::DOUBLE) > 1e-12 * kept.content::DOUBLE
    ELSE later.content != kept.content
END
GROUP BY 1, 2, 3
