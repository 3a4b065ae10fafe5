-- uses: scraped_objects, scraped_cells
SELECT
    *,
    n_base / (SELECT nullif(count(*), 0) FROM scraped_objects WHERE scrape = 'base') AS base_share,
    n_later / (SELECT nullif(count(*), 0) FROM scraped_objects WHERE scrape = 'later') AS later_share,
    CASE WHEN n_base = 0 THEN 'new' WHEN n_later = 0 THEN 'gone' ELSE 'both' END AS status
FROM (
    SELECT field, count(*) FILTER (scrape = 'base') AS n_base, count(*) FILTER (scrape = 'later') AS n_later
    FROM scraped_cells
    GROUP BY field
)
