-- One row per object and key, with the kind of its last value and the strings in it.
-- uses: scraped_objects
SELECT
    scrape,
    pos,
    cell.key AS field,
    CASE cell.type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'ARRAY' THEN 'list'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS kind,
    CASE cell.type
        WHEN 'VARCHAR' THEN [cell.value ->> '$']
        WHEN 'ARRAY' THEN [e ->> '$' FOR e IN json_extract(cell.value, '$[*]') IF json_type(e) = 'VARCHAR']
    END AS entries,
    CASE WHEN entries IS NOT NULL THEN coalesce(array_to_string(entries, ' '), '') END AS text,
    CASE WHEN cell.type = 'ARRAY' THEN json_array_length(cell.value)::INTEGER END AS n_elements
FROM scraped_objects, json_each(CASE WHEN json_valid(rec) THEN rec END) AS cell
QUALIFY row_number() OVER (PARTITION BY scrape, pos, cell.key ORDER BY cell.id DESC) = 1
