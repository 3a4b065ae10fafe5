WITH objects AS (
    SELECT *
    FROM (
        SELECT file_no, generate_subscripts(elements, 1) - 1 AS place, unnest(elements) AS element
        FROM (
            SELECT file_no, CASE WHEN json_valid(content) THEN json_extract(content, '$[*]') END AS elements
            FROM wiki_files
        )
    )
    WHERE json_type(element) = 'OBJECT'
),
cells AS (
    SELECT file_no, place, cell.key, cell.type, cell.value ->> '$' AS text
    FROM objects, json_each(element) AS cell
    QUALIFY row_number() OVER (PARTITION BY file_no, place, cell.key ORDER BY cell.id DESC) = 1
)
SELECT
    file_no,
    place,
    coalesce(list(key ORDER BY key) FILTER (key IS NOT NULL), []) AS fields,
    coalesce(list(key ORDER BY key) FILTER (type = 'ARRAY'), []) AS list_fields,
    coalesce(list(key ORDER BY key) FILTER (type = 'NULL'), []) AS null_fields,
    max(text) FILTER (key = 'title' AND type = 'VARCHAR') AS title,
    max(text) FILTER (key = 'imdb_link' AND type = 'VARCHAR') AS imdb_link
FROM objects
LEFT JOIN cells USING (file_no, place)
GROUP BY file_no, place
