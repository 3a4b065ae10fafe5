-- uses: match_sources
SELECT row_no, imdb_id, title_wiki, title_kaggle
FROM match_sources
WHERE (title_wiki = title_kaggle) IS NOT TRUE
