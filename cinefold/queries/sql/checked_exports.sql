-- Every row of the export and of its updates, typed, with the first field that is wrong.
WITH converted AS (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(text, ' *-?\d+ *') THEN try_cast(text AS BIGINT) END
            FOR text IN [budget, id]
        ] AS integers,
        [
            CASE
                WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(try_cast(text AS DOUBLE))
                THEN try_cast(text AS DOUBLE)
            END
            FOR text IN [popularity, revenue, runtime, vote_average, vote_count]
        ] AS decimals,
        CASE
            WHEN regexp_full_match(release_date, ' *\d{4}-\d\d-\d\d *') AND release_date NOT LIKE '%0000-%'
            THEN try_cast(release_date AS DATE)
        END AS day
    FROM (SELECT * FROM film_metadata UNION ALL BY NAME SELECT * FROM metadata_updates)
)
SELECT
    row_no, update_no, exported_at, adult,
    CASE
        WHEN adult IS DISTINCT FROM 'False' THEN ['adult', adult]
        WHEN integers[1] IS NULL THEN ['budget', c.budget]
        WHEN integers[2] IS NULL AND id IS NOT NULL THEN ['id', id]
        WHEN decimals[1] IS NULL AND c.popularity IS NOT NULL THEN ['popularity', c.popularity]
        WHEN day IS NULL AND c.release_date IS NOT NULL THEN ['release_date', c.release_date]
        WHEN decimals[2] IS NULL AND c.revenue IS NOT NULL THEN ['revenue', c.revenue]
        WHEN decimals[3] IS NULL AND c.runtime IS NOT NULL THEN ['runtime', c.runtime]
        WHEN decimals[4] IS NULL AND c.vote_average IS NOT NULL THEN ['vote_average', c.vote_average]
        WHEN decimals[5] IS NULL AND c.vote_count IS NOT NULL THEN ['vote_count', c.vote_count]
    END AS problem,
    integers[2] AS kaggle_id,
    imdb_id, title, original_title, tagline, overview, belongs_to_collection, genres, original_language,
    spoken_languages, production_companies, production_countries,
    integers[1] AS budget,
    decimals[2] AS revenue,
    decimals[3] AS runtime,
    decimals[1] AS popularity,
    decimals[4] AS vote_average,
    decimals[5] AS vote_count,
    day AS release_date,
    c.video IS NOT DISTINCT FROM 'True' AS video
FROM converted AS c
