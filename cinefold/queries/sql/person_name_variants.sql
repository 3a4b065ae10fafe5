-- uses: film_credits
SELECT
    person,
    count(*) AS n_credits,
    first(person) OVER (PARTITION BY lower(nfc_normalize(person)) ORDER BY count(*) DESC, person) AS usual_spelling
FROM film_credits
GROUP BY person
QUALIFY person != usual_spelling
