-- uses: build_movies_with_ratings
SELECT * FROM build_movies_with_ratings
