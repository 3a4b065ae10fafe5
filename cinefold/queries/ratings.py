"""Queries that validate, reshape and summarise the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.functions.numbers import is_finite
from cinefold.jobs import cleaning, upserts
from cinefold.operators import casts, columns, pivot, sketches, statistics
from cinefold.plans import ratings
from cinefold.plans.rules import RATING_SCALE
from cinefold.queries.catalog import Catalog, materialize_table
from cinefold.sources.inputs import read_input
from cinefold.sources.warehouse import Warehouse


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ratings")


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid ratings separately and return the invalid ones with their rejection reason."""
    warehouse = Warehouse.temporary(spark)
    cleaning.store_validated_ratings(_read_ratings(spark, data_dir), warehouse)
    return warehouse.read(cleaning.QUARANTINED_RATINGS)


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each rating's Unix epoch seconds with a timestamp."""
    return casts.epoch_to_timestamp(
        _read_ratings(spark, data_dir), "epoch_s", "rated_at"
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raters per film and rating value."""
    return pivot.group_count(
        _read_ratings(spark, data_dir), ["movie_id", "rating"], "user_id"
    )


def pivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a pivot table of counts by film and observed rating value, and return it in long format."""
    finite_df = _read_ratings(spark, data_dir).filter(is_finite(F.col("rating")))
    pivot_df = pivot.pivot_counts(finite_df, "movie_id", "rating", "user_id")
    stored_df = materialize_table(
        "rating_pivot",
        columns.prefix_columns(pivot_df, "rating_", exclude=["movie_id"]),
    )
    return pivot.unpivot_cells(stored_df, "movie_id", "column_name", "n_ratings")


def prefix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot counts over the ten values of the rating scale, with columns named like ``rating_0.5``."""
    pivot_df = pivot.pivot_counts(
        _read_ratings(spark, data_dir), "movie_id", "rating", "user_id", RATING_SCALE
    )
    return columns.prefix_columns(pivot_df, "rating_", exclude=["movie_id"])


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the rating values."""
    summary_df = statistics.describe_numeric(_read_ratings(spark, data_dir), "rating")
    return summary_df.withColumnsRenamed(
        {name: f"{name}_rating" for name in ("mean", "std", "min", "max")}
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for film popularity, a high-cardinality column."""
    return statistics.describe_numeric(
        Catalog(spark, data_dir).metadata(), "popularity"
    )


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the rating values with ten equal-width bins."""
    return statistics.histogram(_read_ratings(spark, data_dir), "rating")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the metadata's ``vote_average`` with ten equal-width bins."""
    return statistics.histogram(Catalog(spark, data_dir).metadata(), "vote_average")


def film_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each film's ratings: rater count, mean, spread, exact median, and first and last date."""
    return ratings.film_summary(_read_ratings(spark, data_dir))


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by film and month, with running totals."""
    return ratings.monthly_trend(_read_ratings(spark, data_dir))


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each film's daily rating count."""
    return ratings.detect_rating_bursts(_read_ratings(spark, data_dir))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per film, per year and overall.

    The estimates come from stored sketches that later loads update incrementally.
    """
    warehouse = Warehouse.temporary(spark)
    upserts.add_rater_sketches(_read_ratings(spark, data_dir), warehouse)
    return ratings.estimate_distinct_raters(
        upserts.rater_sketch_table(warehouse).read()
    )


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rating feed's median and tail delivery latency per day."""
    return ratings.feed_delays(read_input(spark, data_dir, "rating_feed"))


def approx_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films that account for at least 0.1% of all ratings, using approximate counts."""
    frequent_df = sketches.frequent_values(
        _read_ratings(spark, data_dir), "movie_id", min_share=0.001
    )
    return frequent_df.withColumnRenamed("n_rows", "approx_rows")
