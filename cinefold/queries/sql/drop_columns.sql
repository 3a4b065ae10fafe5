-- uses: match_sources
SELECT * EXCLUDE (title_wiki, release_date_wiki, companies) FROM match_sources
