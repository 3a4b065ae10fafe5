WITH lines AS (
    SELECT file_no, line, line.split(',') AS texts
    FROM (
        SELECT file_no, unnest(content.regexp_replace('^\x{FEFF}', '').regexp_split_to_array('\r?\n')) AS line
        FROM rating_files
    )
    WHERE line NOT IN ('', 'userId,movieId,rating,timestamp')
),
judged AS (
    SELECT
        *,
        len(texts) = 4
            AND list_bool_and([
                text = '' OR (regexp_full_match(text, '-?\d+') AND try_cast(text AS BIGINT) IS NOT NULL)
                FOR text IN [texts[1], texts[2], texts[4]]
            ])
            AND (
                texts[3] = ''
                OR regexp_full_match(texts[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(texts[3] AS DOUBLE)) IS TRUE
            ) AS accepted
    FROM lines
)
SELECT
    file_no,
    accepted,
    if(accepted, try_cast(texts[1] AS BIGINT), NULL) AS user_id,
    if(accepted, try_cast(texts[2] AS BIGINT), NULL) AS movie_id,
    if(accepted, try_cast(texts[3] AS DOUBLE), NULL) AS rating,
    if(accepted, try_cast(texts[4] AS BIGINT), NULL) AS epoch_s,
    if(accepted, NULL, line) AS bad_line
FROM judged
