-- Each release date text in both readings. DuckDB's \s is widened to Unicode white space.
-- uses: canonical_cells
WITH tokens AS (
    SELECT
        scrape,
        pos,
        text,
        corrected,
        'January|February|March|April|May|June|July|August|September|October|November|December' AS months,
        if(
            corrected,
            'MONTH\s\d{1,2},\s\d{4}|\d{4}.[01]\d.[0-3]\d|MONTH\s\d{4}|\d{4}|\d{1,2}\sMONTH\s\d{4}',
            'MONTH\s[123]\d,\s\d{4}|\d{4}.[01]\d.[123]\d|MONTH\s\d{4}|\d{4}'
        ).replace('MONTH', '(?:' || months || ')').replace('\s', '[\s\v\x85\pZ]') AS forms,
        nullif(regexp_extract(text, forms), '') AS token
    FROM (SELECT *, unnest([false, true]) AS corrected FROM canonical_cells)
    WHERE field = 'Release date' AND text IS NOT NULL
),
parts AS (
    SELECT
        *,
        CASE
            WHEN regexp_matches(token, '^\d{4}.') THEN [token[1:4], token[6:7], token[9:10]]
            ELSE [
                right(token, 4),
                coalesce(list_position(months.split('|'), regexp_extract(token, months)), 1)::VARCHAR,
                coalesce(nullif(regexp_extract(left(token, -4), '\d+'), ''), '1')
            ]
        END::INTEGER[] AS ymd
    FROM tokens
)
SELECT scrape, pos, text, corrected, token, try(make_date(nullif(ymd[1], 0), ymd[2], ymd[3])) AS day
FROM parts
