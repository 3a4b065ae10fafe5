-- uses: date_values
SELECT
    pos,
    max(token) FILTER (NOT corrected) AS token,
    max(day) FILTER (NOT corrected) AS release_date,
    max(day) FILTER (corrected) AS full_date
FROM date_values
WHERE scrape = 'base'
GROUP BY pos
