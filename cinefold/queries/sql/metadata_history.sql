-- uses: metadata_versions
WITH entries AS (
    SELECT *, if(removed, 'removed', to_json({'t': title, 'b': budget, 'r': revenue + 0})::VARCHAR) AS state
    FROM metadata_versions
    QUALIFY row_number() OVER (PARTITION BY kaggle_id, exported_at ORDER BY update_no DESC) = 1
),
changes AS (
    SELECT *
    FROM entries
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY kaggle_id ORDER BY exported_at NULLS FIRST)
)
SELECT
    kaggle_id,
    exported_at AS valid_from,
    lead(exported_at) OVER (PARTITION BY kaggle_id ORDER BY exported_at NULLS FIRST) AS valid_to,
    title,
    budget,
    revenue
FROM changes
QUALIFY NOT removed
