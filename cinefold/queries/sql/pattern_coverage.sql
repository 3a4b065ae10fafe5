-- uses: format_tests
SELECT field, pattern_name, count(pos) AS n_values, count(*) FILTER (matched) AS n_matches
FROM format_tests
GROUP BY field, pattern_name
