-- uses: dedup_keep_first
WITH lists AS (
    SELECT
        kaggle_id,
        field,
        [
            name[10:-2]
            FOR name IN regexp_extract_all(text, '''name'': (?:''[^'']*''|"[^"]*")')
            IF length(name) > 10
        ] AS names
    FROM dedup_keep_first
    UNPIVOT (text FOR field IN (genres, production_companies, production_countries, spoken_languages))
)
SELECT DISTINCT kaggle_id, field, entry, list_position(names, entry)::INTEGER AS place
FROM (SELECT *, unnest(names) AS entry FROM lists)
