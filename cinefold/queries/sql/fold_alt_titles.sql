-- uses: scraped_objects, canonical_cells
SELECT
    pos,
    list(field ORDER BY field) FILTER (is_alt_title) AS alt_keys,
    list(text ORDER BY field) FILTER (is_alt_title) AS alt_texts,
    (len(list_distinct(json_keys(any_value(rec)))) - count(*) FILTER (is_alt_title))::INTEGER AS other_keys
FROM scraped_objects
LEFT JOIN canonical_cells USING (scrape, pos)
WHERE scrape = 'base'
GROUP BY pos
