-- uses: match_sources
SELECT row_no, imdb_id, companies, production_companies FROM match_sources
