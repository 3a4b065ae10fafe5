-- uses: scan_fact_csv
SELECT file_no, user_id, movie_id, rating, epoch_s FROM scan_fact_csv WHERE accepted
