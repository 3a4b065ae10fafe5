-- uses: equal_width_bins
SELECT * EXCLUDE (measure) FROM equal_width_bins WHERE measure = 'vote_average'
