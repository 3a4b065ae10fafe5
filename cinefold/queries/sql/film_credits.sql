-- uses: build_movies
SELECT imdb_id, job, trim(name, ' ') AS person, min(place)::INTEGER AS billing
FROM (
    SELECT imdb_id, job, unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM build_movies
    UNPIVOT (names FOR job IN (director, producers, starring, cinematography, editors, writers, composers))
)
WHERE imdb_id IS NOT NULL AND person != ''
GROUP BY imdb_id, job, person
