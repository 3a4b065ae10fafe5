SELECT
    count(*) AS n_values,
    avg(rating) AS mean_rating,
    stddev_samp(rating) AS std_rating,
    min(rating) AS min_rating,
    quantile_cont(rating, 0.25) AS q25,
    quantile_cont(rating, 0.5) AS q50,
    quantile_cont(rating, 0.75) AS q75,
    max(rating) AS max_rating
FROM ratings
WHERE isfinite(rating)
