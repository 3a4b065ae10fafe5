-- uses: money_values
SELECT pos, collapsed AS text FROM money_values WHERE scrape = 'base' AND field = 'Box office' AND tidied
