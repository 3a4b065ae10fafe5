-- uses: match_sources
SELECT
    row_no,
    if(pair.runtime = 0, running_time, pair.runtime) AS runtime,
    if(pair.budget_kaggle = 0, budget_wiki, pair.budget_kaggle) AS budget_kaggle,
    if(pair.revenue = 0, box_office, pair.revenue) AS revenue
FROM match_sources AS pair
