-- uses: match_sources
SELECT
    row_no,
    'budget' AS comparison,
    coalesce(budget_wiki, 0) AS wiki_value,
    coalesce(budget_kaggle, 0)::DOUBLE AS metadata_value
FROM match_sources
UNION ALL
SELECT row_no, 'revenue', coalesce(box_office, 0), coalesce(revenue, 0) FROM match_sources
UNION ALL
SELECT row_no, 'revenue_below_billion', box_office, coalesce(revenue, 0) FROM match_sources WHERE box_office < 1e9
UNION ALL
SELECT row_no, 'release_date', release_date_wiki - DATE '1970-01-01', release_date_kaggle - DATE '1970-01-01'
FROM match_sources
