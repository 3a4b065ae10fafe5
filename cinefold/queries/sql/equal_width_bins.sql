-- Ten bins each for the rating values and for the export's vote averages.
-- uses: clean_metadata
WITH points AS (
    SELECT 'rating' AS measure, rating AS x FROM ratings WHERE isfinite(rating)
    UNION ALL
    SELECT 'vote_average', vote_average FROM clean_metadata WHERE vote_average IS NOT NULL
),
bins AS (
    SELECT
        measure,
        min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
        max(x) + if(min(x) = max(x), 0.5, 0) AS hi,
        unnest(range(10))::INTEGER AS bin_no
    FROM points
    GROUP BY measure
)
SELECT
    measure,
    bin_no,
    lo + bin_no * (hi - lo) / 10 AS lower_edge,
    lo + (bin_no + 1) * (hi - lo) / 10 AS upper_edge,
    count(*) FILTER (least(floor(10 * (x - lo) / (hi - lo)), 9) = bin_no) AS n_values
FROM bins
JOIN points USING (measure)
GROUP BY measure, bin_no, lo, hi
