-- uses: drop_conflicts
SELECT
    field,
    count(*) FILTER (known) AS n_both,
    count(*) FILTER (known AND 20 * abs(round(x) - round(y)) <= abs(round(x))) AS n_close,
    nullif(corr(x, y) FILTER (known), 'NaN') AS correlation,
    count(*) FILTER (x = 0 AND y IS NOT NULL) AS n_filled,
    count(*) FILTER (x = 0 AND y IS NULL) AS n_unfilled
FROM (VALUES ('runtime'), ('budget'), ('revenue')) AS fields (field)
LEFT JOIN (
    SELECT *, x != 0 AND y != 0 AS known
    FROM (
        SELECT
            unnest(['runtime', 'budget', 'revenue']) AS field,
            unnest([runtime, budget_kaggle, revenue]) AS x,
            unnest([running_time, budget_wiki, box_office]) AS y
        FROM drop_conflicts
    )
) USING (field)
GROUP BY field
