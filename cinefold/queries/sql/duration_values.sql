-- uses: canonical_cells
SELECT
    scrape,
    pos,
    text,
    try_cast(parts.hours AS DOUBLE) AS hour_part,
    try_cast(parts.minutes AS DOUBLE) AS minute_part,
    try_cast(parts.plain AS DOUBLE) AS plain_minutes
FROM (
    SELECT
        *,
        regexp_extract(
            text,
            '(\d+)[\s\v\x85\pZ]*ho?u?r?s?[\s\v\x85\pZ]*(\d*)|(\d+)[\s\v\x85\pZ]*m',
            ['hours', 'minutes', 'plain']
        ) AS parts
    FROM canonical_cells
    WHERE field = 'Running time' AND text IS NOT NULL
)
