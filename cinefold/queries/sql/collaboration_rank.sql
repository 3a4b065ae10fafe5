-- uses: film_credits
WITH RECURSIVE ties AS (
    SELECT a.person, b.person AS partner, count(DISTINCT imdb_id) AS weight
    FROM film_credits AS a
    JOIN film_credits AS b USING (imdb_id)
    WHERE a.person != b.person AND list_sort([a.job, b.job]) = ['director', 'starring']
    GROUP BY 1, 2
),
nodes AS (
    SELECT person, count(*) AS n_partners, sum(weight) AS strength, count(*) OVER () AS n FROM ties GROUP BY person
),
scores (step, person, score) AS (
    SELECT 0, person, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, partner, 0.15::DOUBLE / n + 0.85 * sum(score * weight / strength)
    FROM scores
    JOIN nodes USING (person)
    JOIN ties USING (person)
    WHERE step < 20
    GROUP BY step, partner, n
)
SELECT person, n_partners, score FROM scores JOIN nodes USING (person) WHERE step = 20
