-- uses: refresh_movies
SELECT * FROM refresh_movies
