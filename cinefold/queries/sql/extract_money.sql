-- uses: money_values
SELECT pos, text, token FROM money_values WHERE scrape = 'base' AND field = 'Box office' AND NOT tidied
