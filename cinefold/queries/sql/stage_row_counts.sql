-- uses: extract_id, filter_by_keys, select_film_records, keep_where_equal, clean_metadata
-- uses: match_sources, build_movies
SELECT *, rows_in - rows_out AS rows_dropped
FROM (
    VALUES
        ('wiki_parse', (SELECT count(*) FROM wiki_records), (SELECT count(*) FROM extract_id)),
        ('wiki_filter', (SELECT count(*) FROM extract_id), (SELECT count(*) FROM filter_by_keys)),
        ('wiki_dedup', (SELECT count(*) FROM filter_by_keys), (SELECT count(*) FROM select_film_records)),
        ('metadata_adult', (SELECT count(*) FROM film_metadata), (SELECT count(*) FROM keep_where_equal)),
        ('metadata_types', (SELECT count(*) FROM keep_where_equal), (SELECT count(*) FROM clean_metadata)),
        ('match', (SELECT count(*) FROM clean_metadata), (SELECT count(*) FROM match_sources)),
        ('conflicts', (SELECT count(*) FROM match_sources), (SELECT count(*) FROM build_movies))
) AS stages (stage, rows_in, rows_out)
