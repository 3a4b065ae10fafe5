-- uses: clean_wiki, typed_pages
SELECT * EXCLUDE (pos)
FROM (
    SELECT *, NULL::TIMESTAMP AS scraped_at FROM clean_wiki
    UNION ALL
    SELECT page.* EXCLUDE (scrape), scraped_at
    FROM typed_pages AS page
    JOIN wiki_updates ON pos = scrape_no
    WHERE scrape = 'later' AND imdb_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY scraped_at DESC NULLS LAST, pos DESC) = 1
