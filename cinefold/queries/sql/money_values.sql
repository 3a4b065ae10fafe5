-- DuckDB has no lookahead. A range keeps the character after its dash instead, and a control
-- character marks the places where a grouped amount must not end.
-- uses: canonical_cells
SELECT
    * EXCLUDE (marked),
    try_cast(regexp_replace(token, '[^0-9.]', '', 'g') AS DOUBLE)
        * CASE WHEN token ILIKE '%mill%' THEN 1e6 WHEN token ILIKE '%bill%' THEN 1e9 ELSE 1 END AS dollars
FROM (
    SELECT
        scrape,
        pos,
        field,
        text,
        tidied,
        regexp_replace(text, '\$.*[-—–]([^a-z]|$)', '$\1', 'g') AS collapsed,
        CASE
            WHEN NOT tidied THEN text
            WHEN field = 'Budget' THEN regexp_replace(collapsed, '\[\d+\][\s\v\x85\pZ]*', '', 'g')
            ELSE collapsed
        END AS tested_text,
        regexp_extract(
            regexp_replace(tested_text, '(?i)[\s\v\x85\pZ][mb]illion', chr(1) || '\0', 'g'),
            '(?i)(\$[\s\v\x85\pZ]*\d+\.?\d*[\x01\s\v\x85\pZ]*[mb]illi?on)'
                || '|(\$[\s\v\x85\pZ]*\d{1,3}(?:[,.]\d{3})+)(?:[^\x01]|$)',
            ['word', 'grouped']
        ) AS marked,
        nullif(replace(concat(marked['word'], marked['grouped']), chr(1), ''), '') AS token
    FROM (SELECT *, unnest([true, false]) AS tidied FROM canonical_cells)
    WHERE field IN ('Box office', 'Budget') AND text IS NOT NULL
)
