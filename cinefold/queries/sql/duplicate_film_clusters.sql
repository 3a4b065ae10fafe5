-- uses: clean_metadata
WITH RECURSIVE links AS (
    SELECT a.row_no AS a, b.row_no AS b FROM clean_metadata AS a JOIN clean_metadata AS b USING (kaggle_id)
    UNION
    SELECT a.row_no, b.row_no
    FROM clean_metadata AS a
    JOIN clean_metadata AS b USING (imdb_id)
    WHERE starts_with(imdb_id, 'tt')
),
reached (row_no, other) AS (
    SELECT row_no, row_no FROM clean_metadata
    UNION
    SELECT row_no, b FROM reached JOIN links ON other = a
)
SELECT row_no, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY row_no
