-- uses: match_sources, normalize_dates, normalize_duration
WITH readings AS (
    SELECT
        row_no,
        imdb_id,
        (release_date_wiki > DATE '1996-01-01' AND release_date_kaggle < DATE '1965-01-01') IS NOT TRUE AS was_kept,
        (full_date > DATE '1996-01-01' AND release_date_kaggle < DATE '1965-01-01') IS NOT TRUE AS is_kept,
        if(runtime = 0, pair.running_time, runtime) AS established,
        if(runtime = 0, full_minutes, runtime) AS corrected
    FROM match_sources AS pair
    LEFT JOIN normalize_dates USING (pos)
    LEFT JOIN normalize_duration USING (pos)
)
SELECT
    row_no,
    imdb_id,
    CASE WHEN NOT was_kept THEN 'added' WHEN NOT is_kept THEN 'removed' ELSE 'changed' END AS change_type,
    if(was_kept, established, NULL) AS runtime,
    if(is_kept, corrected, NULL) AS corrected_runtime
FROM readings
WHERE was_kept != is_kept OR (was_kept AND established IS DISTINCT FROM corrected)
