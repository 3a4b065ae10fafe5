-- uses: clean_wiki
SELECT pos, imdb_id, url, title, box_office, budget, release_date, running_time, director FROM clean_wiki
