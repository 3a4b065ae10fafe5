"""Rating validation rules and per-film metrics.

The ratings table is large and skewed: one film may account for a third of the rows. Every step
therefore starts with a map-side partial aggregation, so windows see one row per film and day or month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinefold.functions.times import epoch_to_date, timestamp_to_epoch
from cinefold.operators.sketches import distinct_sketch
from cinefold.operators.skew import estimate_partitions
from cinefold.plans.rules import MAX_RATING_EPOCH_SECONDS, RATING_SCALE
from cinefold.sources.inputs import RATING_FIELDS

SCALE_COLUMNS = {f"rating_{value}".replace(".", "_"): value for value in RATING_SCALE}
COUNT_COLUMNS = (*SCALE_COLUMNS, "rating_other")

_HAS_REQUIRED_FIELDS = " AND ".join(f"{name} IS NOT NULL" for name in RATING_FIELDS)
_HAS_VALID_RATING = f"rating IN {RATING_SCALE}"
_HAS_VALID_TIMESTAMP = f"epoch_s BETWEEN 1 AND {MAX_RATING_EPOCH_SECONDS}"


def invalid_rating_reason() -> Column:
    """Return ``missing_field``, ``off_scale`` or ``bad_time`` for an invalid rating, otherwise null."""
    return F.expr(
        f"CASE WHEN NOT ({_HAS_REQUIRED_FIELDS}) THEN 'missing_field'"
        f" WHEN NOT ({_HAS_VALID_RATING}) THEN 'off_scale'"
        f" WHEN NOT ({_HAS_VALID_TIMESTAMP}) THEN 'bad_time' END"
    )


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with no ``invalid_rating_reason``, using filters that support Parquet predicate pushdown."""
    return ratings.filter(
        f"{_HAS_REQUIRED_FIELDS} AND {_HAS_VALID_RATING} AND {_HAS_VALID_TIMESTAMP}"
    )


def invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with a ``reason`` column."""
    return ratings.withColumn("reason", invalid_rating_reason()).filter(
        "reason IS NOT NULL"
    )


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and film, breaking timestamp ties by highest rating."""
    # Pack the timestamp and rating into one integer so that max() finds the latest without a sort.
    latest = F.expr("max(epoch_s * 16 + CAST(rating * 2 AS bigint)) AS latest")
    return (
        valid_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .agg(latest)
        .selectExpr(
            "user_id",
            "movie_id",
            "(latest & 15) / 2 AS rating",
            "latest DIV 16 AS epoch_s",
        )
    )


def current_ratings_by_user(ratings: DataFrame) -> DataFrame:
    """Return ``current_ratings`` in bounded-size partitions by user, so per-user work needs no further shuffle."""
    return current_ratings(
        ratings.repartition(estimate_partitions(ratings, ratings.count()), "user_id")
    )


def distinct_user_movie_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, movie_id`` pairs among valid ratings."""
    return valid_ratings(ratings).select("user_id", "movie_id").distinct()


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Count each film's ratings per scale value, plus off-scale ones. Rows without a user are excluded."""
    count_exprs = [
        f"count_if(rating = {value}) AS {name}" for name, value in SCALE_COLUMNS.items()
    ]
    count_exprs.append(f"count_if(NOT {_HAS_VALID_RATING}) AS rating_other")
    filtered = ratings.filter(
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)"
    )
    return filtered.groupBy("movie_id").agg(*map(F.expr, count_exprs))


def rating_date() -> Column:
    """Return the UTC date of a rating."""
    return epoch_to_date(F.col("epoch_s")).alias("rated_on")


def delivery_delay() -> Column:
    """Return the delay in whole seconds between a rating's event time and its arrival in the feed."""
    return timestamp_to_epoch(F.col("received_at")) - F.col("epoch_s")


def rating_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``n_ratings`` and ``rating_sum`` per group. Multiples of 0.5 sum exactly in any order."""
    return ratings.groupBy(*keys).agg(
        F.count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def film_summary(ratings: DataFrame) -> DataFrame:
    """Compute each film's rater count, mean, standard deviation, exact median and rating date range."""

    def nth_rating_sql(position: str) -> str:
        """Build SQL for the rating at a 1-based sorted position, using a count for each of the ten scale values."""
        return " + ".join(
            f"if(count_if(rating < {v}) < {position}, 0.5D, 0D)" for v in RATING_SCALE
        )

    middle_values = nth_rating_sql("(count(1) + 1) DIV 2"), nth_rating_sql(
        "count(1) DIV 2 + 1"
    )
    return (
        current_ratings(ratings)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_users"),
            F.avg("rating").alias("mean_rating"),
            F.stddev_samp("rating").alias("std_rating"),
            F.expr(f"({' + '.join(middle_values)}) / 2").alias("median_rating"),
            epoch_to_date(F.min("epoch_s")).alias("first_day"),
            epoch_to_date(F.max("epoch_s")).alias("last_day"),
        )
    )


def monthly_trend(ratings: DataFrame) -> DataFrame:
    """Compute each film's monthly rating metrics, running totals and month-over-month count change."""
    month = F.trunc(rating_date(), "month").alias("month_start")
    window = Window.partitionBy("movie_id").orderBy("month_start")
    running_count = F.sum("n_ratings").over(window)
    is_consecutive_month = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    previous_count = F.when(
        is_consecutive_month, F.lag("n_ratings").over(window)
    ).otherwise(0)
    return rating_totals(valid_ratings(ratings), "movie_id", month).select(
        "movie_id",
        "month_start",
        "n_ratings",
        F.expr("rating_sum / n_ratings AS mean_rating"),
        running_count.alias("total_ratings"),
        (F.sum("rating_sum").over(window) / running_count).alias("running_mean"),
        (F.col("n_ratings") - previous_count).alias("count_change"),
    )


def detect_rating_bursts(
    ratings: DataFrame, min_ratings: int = 20, factor: int = 10, lookback_days: int = 28
) -> DataFrame:
    """Find days when a film's rating count reaches ``factor`` times its daily average over ``lookback_days``.

    ``n_one_off`` counts that day's ratings from users with no other ratings, a sign of a coordinated campaign.
    """
    valid = valid_ratings(ratings).withColumn("rated_on", rating_date())
    keys = ["movie_id", "rated_on"]
    single_rating_users = (
        valid.groupBy("user_id")
        .agg(F.count("*").alias("n_one_off"), *(F.min(key).alias(key) for key in keys))
        .filter("n_one_off = 1")
    )
    lookback_window = (
        Window.partitionBy("movie_id")
        .orderBy(F.unix_date("rated_on"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        valid.unionByName(single_rating_users, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count("rating").alias("n_ratings"),
            F.avg("rating").alias("mean_rating"),
            F.count("n_one_off").alias("n_one_off"),
        )
        .withColumn("n_before", F.zeroifnull(F.sum("n_ratings").over(lookback_window)))
        .filter(
            f"n_ratings >= {min_ratings} AND {lookback_days} * n_ratings >= {factor} * n_before"
        )
        .select(*keys, "n_ratings", "n_before", "mean_rating", "n_one_off")
    )


def rater_sketches(ratings: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of raters per film and per year, as ``grain, group_id, n_ratings, sketch``."""
    valid = valid_ratings(ratings)
    group_keys = {
        "film": F.col("movie_id"),
        "year": F.year(rating_date()).cast("bigint"),
    }
    by_film, by_year = (
        valid.groupBy(group_key.alias("group_id")).agg(
            F.lit(grain).alias("grain"),
            F.count("*").alias("n_ratings"),
            distinct_sketch("user_id").alias("sketch"),
        )
        for grain, group_key in group_keys.items()
    )
    return by_film.union(by_year).select("grain", "group_id", "n_ratings", "sketch")


def merge_rater_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the ``rater_sketches`` of multiple loads into one row per group."""
    return sketches.groupBy("grain", "group_id").agg(
        F.sum("n_ratings").alias("n_ratings"), F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_raters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct raters per film, per year and overall (by merging the yearly sketches)."""
    yearly_sketches = sketches.filter("grain = 'year'")
    total_sketches = yearly_sketches.withColumns(
        {"grain": F.lit("total"), "group_id": F.lit(None).cast("bigint")}
    )
    return sketches.unionByName(merge_rater_sketches(total_sketches)).select(
        "grain",
        "group_id",
        "n_ratings",
        F.hll_sketch_estimate("sketch").alias("approx_users"),
    )


def feed_delays(feed: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delivery delay per arrival date, with a rank error of at most 0.01%."""
    delay_percentiles = F.percentile_approx(delivery_delay(), [0.5, 0.9, 0.99], 10_000)
    return (
        valid_ratings(feed)
        .groupBy(F.col("received_at").cast("date").alias("received_on"))
        .agg(F.count("*").alias("n_rows"), delay_percentiles.alias("at"))
        .selectExpr(
            "received_on", "n_rows", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )
