-- uses: valid_ratings
WITH months AS (
    SELECT movie_id, date_trunc('month', rated_on)::DATE AS month_start, count(*) AS n, sum(rating) AS total
    FROM valid_ratings
    GROUP BY movie_id, month_start
)
SELECT
    this.movie_id,
    this.month_start,
    this.n AS n_ratings,
    this.total / this.n AS mean_rating,
    (sum(this.n) OVER so_far)::BIGINT AS total_ratings,
    sum(this.total) OVER so_far / sum(this.n) OVER so_far AS running_mean,
    this.n - coalesce(earlier.n, 0) AS count_change
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.movie_id = this.movie_id AND earlier.month_start + INTERVAL 1 MONTH = this.month_start
WINDOW so_far AS (PARTITION BY this.movie_id ORDER BY this.month_start)
