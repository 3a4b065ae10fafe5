-- uses: money_values
SELECT pos, field, token, dollars FROM money_values WHERE scrape = 'base' AND tidied
