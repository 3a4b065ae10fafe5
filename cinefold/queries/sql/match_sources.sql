-- uses: join_with_suffixes
SELECT
    row_no, pos, imdb_id, kaggle_id, title_wiki, title_kaggle, budget_wiki, budget_kaggle,
    release_date_wiki, release_date_kaggle, box_office, revenue, running_time, runtime,
    companies, production_companies
FROM join_with_suffixes
