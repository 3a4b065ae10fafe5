-- uses: film_editions
SELECT
    CASE grouping(decade, original_language) WHEN 0 THEN 'decade_language' WHEN 1 THEN 'decade' ELSE 'total' END
        AS grain,
    decade,
    original_language,
    count(*) AS n_films,
    sum(budget) AS total_budget,
    sum(revenue) AS total_revenue,
    median(revenue / budget) AS median_return
FROM (
    SELECT *, (year(release_date) // 10 * 10)::INTEGER AS decade
    FROM film_editions
    WHERE edition = 'built' AND budget > 0 AND revenue > 0 AND kaggle_id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY kaggle_id)
)
GROUP BY ROLLUP (decade, original_language)
HAVING n_films > 0
