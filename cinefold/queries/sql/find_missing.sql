-- uses: match_sources
SELECT row_no, 'title_kaggle' AS column_name, imdb_id, kaggle_id
FROM match_sources
WHERE coalesce(title_kaggle, '') = ''
UNION ALL
SELECT row_no, 'release_date_wiki', imdb_id, kaggle_id FROM match_sources WHERE release_date_wiki IS NULL
