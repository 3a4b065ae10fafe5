-- uses: free_text_cells
SELECT
    field,
    text.regexp_replace('[0-9]+', '9', 'g').regexp_replace('[A-Za-z]+', 'a', 'g') AS shape,
    count(*) AS n_values,
    arg_min(text, pos) AS example
FROM free_text_cells
WHERE text IS NOT NULL
GROUP BY field, shape
