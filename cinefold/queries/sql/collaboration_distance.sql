-- uses: film_credits
WITH RECURSIVE people AS (SELECT person, count(DISTINCT imdb_id) AS n_films FROM film_credits GROUP BY person),
reached (person, hops) USING KEY (person) AS (
    (SELECT person, 0 FROM people ORDER BY n_films DESC, person LIMIT 1)
    UNION ALL
    SELECT DISTINCT partner.person, hops + 1
    FROM reached
    JOIN film_credits AS own USING (person)
    JOIN film_credits AS partner USING (imdb_id)
    WHERE partner.person NOT IN (SELECT person FROM recurring.reached)
)
SELECT * FROM people LEFT JOIN reached USING (person)
