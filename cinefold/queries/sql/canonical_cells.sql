-- The cells after synonyms are merged, each marked if it is an alternate title.
-- uses: scraped_cells, key_priorities
SELECT
    cell.* REPLACE (coalesce(canonical, cell.field) AS field),
    source_key,
    cell.field IN (
        'Also known as', 'Arabic', 'Cantonese', 'Chinese', 'French', 'Hangul', 'Hebrew', 'Hepburn',
        'Japanese', 'Literally', 'Mandarin', 'McCune-Reischauer', 'Original title', 'Polish',
        'Revised Romanization', 'Romanized', 'Russian', 'Simplified', 'Traditional', 'Yiddish'
    ) AS is_alt_title
FROM scraped_cells AS cell
LEFT JOIN key_priorities ON cell.field = source_key
QUALIFY row_number() OVER (PARTITION BY scrape, pos, coalesce(canonical, cell.field) ORDER BY priority) = 1
