-- Each known format against each value of its field. DuckDB's \s is widened to Unicode white space.
-- A control character marks the places where a grouped amount must not end.
-- uses: free_text_cells, money_values
WITH formats AS (
    SELECT
        unnest(fields) AS field,
        pattern_name,
        pattern.replace('\s', '[\s\v\x85\pZ]').replace(
            'MONTH', '(?:January|February|March|April|May|June|July|August|September|October|November|December)'
        ) AS expanded
    FROM (
        VALUES
            (['Box office', 'Budget'], 'money_word', '(?i)\$\s*\d+\.?\d*\s*[mb]illi?on'),
            (['Box office', 'Budget'], 'money_grouped', '\$\s*\d{1,3}(?:[,.]\d{3})+(?:[^\x01]|$)'),
            (['Release date'], 'date_full', 'MONTH\s[123]\d,\s\d{4}'),
            (['Release date'], 'date_numeric', '\d{4}.[01]\d.[123]\d'),
            (['Release date'], 'date_month', 'MONTH\s\d{4}'),
            (['Release date'], 'date_year', '\d{4}'),
            (['Running time'], 'minutes_exact', '(?i)^\d*\s*minutes$'),
            (['Running time'], 'minutes_prefix', '(?i)^\d*\s*m')
    ) AS known (fields, pattern_name, pattern)
),
texts AS (
    SELECT pos, field, text AS raw_text, coalesce(money.tested_text, text) AS tested_text
    FROM free_text_cells
    LEFT JOIN (SELECT pos, field, tested_text FROM money_values WHERE scrape = 'base' AND tidied) AS money
        USING (pos, field)
    WHERE text IS NOT NULL
)
SELECT
    * EXCLUDE (expanded),
    regexp_matches(
        if(
            pattern_name = 'money_grouped',
            regexp_replace(tested_text, '(?i)[\s\v\x85\pZ][mb]illion', chr(1), 'g'),
            tested_text
        ),
        expanded
    ) AS matched
FROM formats
LEFT JOIN texts USING (field)
