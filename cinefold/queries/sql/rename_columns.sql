-- uses: join_with_suffixes
SELECT
    row_no,
    title_kaggle AS title,
    budget_kaggle AS budget,
    release_date_kaggle AS release_date,
    url AS wikipedia_url
FROM join_with_suffixes
