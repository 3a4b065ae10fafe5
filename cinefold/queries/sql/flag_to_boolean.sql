SELECT row_no, coalesce(video = 'True', false) AS video FROM film_metadata
