-- uses: date_values
SELECT pos, text, token FROM date_values WHERE scrape = 'base' AND NOT corrected
