SELECT * FROM film_metadata WHERE adult IS NULL OR adult NOT IN ('True', 'False')
