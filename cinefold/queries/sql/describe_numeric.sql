-- uses: clean_metadata
SELECT
    count(popularity) AS n_values,
    avg(popularity) AS mean,
    stddev_samp(popularity) AS std,
    min(popularity) AS min,
    quantile_cont(popularity, 0.25) AS q25,
    quantile_cont(popularity, 0.5) AS q50,
    quantile_cont(popularity, 0.75) AS q75,
    max(popularity) AS max
FROM clean_metadata
