-- The rows of both scrapes that hold a JSON object.
SELECT *
FROM (
    SELECT 'base' AS scrape, pos, rec FROM wiki_records
    UNION ALL
    SELECT 'later', scrape_no, rec FROM wiki_updates
)
WHERE CASE WHEN json_valid(rec) THEN json_type(rec) = 'OBJECT' END
