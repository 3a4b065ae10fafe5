-- uses: match_sources
SELECT row_no, pos, imdb_id, title_wiki, title_kaggle, release_date_wiki, release_date_kaggle
FROM match_sources
WHERE release_date_wiki > DATE '1996-01-01' AND release_date_kaggle < DATE '1965-01-01'
