SELECT * EXCLUDE (adult) FROM film_metadata WHERE adult = 'False'
