-- uses: duration_values
SELECT * EXCLUDE (scrape) FROM duration_values WHERE scrape = 'base'
