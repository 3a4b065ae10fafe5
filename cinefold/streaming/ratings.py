"""Streaming jobs for rating files and the rating feed. ``every`` is the trigger interval (see ``start_job``)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinefold.jobs.ingest import ensure_rating_tables
from cinefold.jobs.rating_files import sync_ratings
from cinefold.operators.ordering import merge_sessions
from cinefold.operators.rows import dedup_keep_first, top_per_group
from cinefold.operators.skew import salted_join, estimate_partitions
from cinefold.plans.metadata import deduplicate_metadata
from cinefold.plans.ratings import (
    rating_date,
    rating_counts,
    rating_totals,
    valid_ratings,
)
from cinefold.scratch import intermediate_tables, materialize, snapshot
from cinefold.sources.blocks import add_file_metadata, watch_files
from cinefold.sources.inputs import RATING_FIELDS
from cinefold.sources.merged_table import MergedTable
from cinefold.sources.warehouse import Warehouse
from cinefold.streaming.runner import start_job, state_settings

UNIQUE_RATINGS = "unique_ratings"
LATE_RATINGS = "late_ratings"

SESSION_GAP_SECONDS = 1800
TRENDING_WINDOW_DAYS = 7
TRENDING_TOP_N = 10


def _additive_table(
    warehouse: Warehouse, name: str, keys: Sequence[str]
) -> MergedTable:
    """Return a table that merges batches by grouping on ``keys`` and summing all other columns."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sums = [F.expr(f"sum({col}) AS {col}") for col in df.columns if col not in keys]
        return df.groupBy(*keys).agg(*sums)

    return MergedTable(warehouse, name, keys, sum_by_key)


def _is_late() -> Column:
    """Return whether a valid rating arrived more than 24 hours after its event time."""
    return F.expr(
        "received_at > TIMESTAMP_NTZ '1970-01-02 00:00:00' + try_multiply(INTERVAL '1' SECOND, epoch_s)"
    )


def load_rating_files(
    input_dir: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each new file in ``input_dir`` to ``ratings`` exactly once, with one audit row per batch.

    The file ledger is shared with ``run_etl``, so each skips files loaded by the other, and replaying
    a batch is a no-op. The stream processes each path only once; ``run_etl`` detects later file changes.
    """
    files = watch_files(warehouse.spark, input_dir)
    ensure_rating_tables(warehouse)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        with intermediate_tables():
            sync_ratings(add_file_metadata(batch_df, input_dir), warehouse)

    return start_job("rating-files", files, process_batch, warehouse, every)


def count_table(warehouse: Warehouse) -> MergedTable:
    """Return the per-film ``rating_counts`` table. Create it from existing ratings before starting the feed."""
    return _additive_table(warehouse, "rating_counts", ["movie_id"])


def count_ratings(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``count_table`` from the feed without recounting earlier ratings."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        count_table(warehouse).merge(rating_counts(batch_df), label)

    return start_job("rating-counts", feed, process_batch, warehouse, every)


def dedup_ratings(
    feed: DataFrame,
    metadata: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Deduplicate valid ratings, enrich them with film titles and append them to ``unique_ratings``.

    Duplicates can arrive at any time, so deduplication state never expires. Spark's state store
    needs one lookup per row, whereas a join would scan the whole table for every batch.
    The title lookup is computed once each time the job starts.
    """
    titles = materialize(
        deduplicate_metadata(metadata).selectExpr("kaggle_id AS movie_id", "title")
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        batch_snapshot = snapshot(batch_df)
        enriched_df = salted_join(
            batch_snapshot.data, titles, "movie_id", by="user_id", how="left"
        )
        warehouse.append(
            UNIQUE_RATINGS, enriched_df.select(*RATING_FIELDS, "title"), label
        )
        batch_snapshot.release()

    deduplicated_df = valid_ratings(feed).select(*RATING_FIELDS).dropDuplicates()
    with state_settings(feed.sparkSession, state_partitions):
        return start_job(
            "unique-ratings", deduplicated_df, process_batch, warehouse, every
        )


def _daily_table(warehouse: Warehouse) -> MergedTable:
    return _additive_table(warehouse, "daily_ratings", ["movie_id", "rated_on"])


def count_daily(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``daily_ratings`` and append late-arriving ratings to ``late_ratings``."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        warehouse.append(LATE_RATINGS, batch_df.filter("late").drop("late"), label)
        metrics = batch_df.select(
            "movie_id",
            rating_date(),
            F.expr("if(late, 0, 1) AS n_on_time"),
            F.expr("if(late, 0, rating) AS rating_sum"),
            F.expr("if(late, 1, 0) AS n_late"),
        )
        _daily_table(warehouse).merge(metrics, label)

    flagged_df = valid_ratings(feed).withColumn("late", _is_late())
    return start_job("daily-ratings", flagged_df, process_batch, warehouse, every)


def daily_ratings(warehouse: Warehouse) -> DataFrame:
    """Return the on-time count, mean on-time rating and late count per film and rating date."""
    mean = "try_divide(rating_sum, n_on_time) AS mean_rating"
    return (
        _daily_table(warehouse)
        .read()
        .selectExpr("movie_id", "rated_on", "n_on_time", mean, "n_late")
    )


def _trending_table(warehouse: Warehouse) -> MergedTable:
    def merge_rankings(window_totals: DataFrame) -> DataFrame:
        """Rank each film's latest total per window. Counts only increase, so the largest is the latest."""
        latest_df = dedup_keep_first(
            window_totals, ["window_start", "movie_id"], [F.desc("n_ratings")]
        )
        return _rank_top_films(latest_df)

    return MergedTable(warehouse, "trending_films", ["window_start"], merge_rankings)


def _rank_top_films(window_totals: DataFrame) -> DataFrame:
    return top_per_group(
        window_totals,
        ["window_start"],
        [F.desc("n_ratings"), "movie_id"],
        TRENDING_TOP_N,
    )


def chart_trending(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``trending_films`` from on-time ratings.

    A film's rank can only improve in windows where it has new ratings, so each batch recomputes just
    those (film, window) totals from the stored daily totals and merges them into the rankings.

    The batch's (film, date) keys are unioned into the aggregation as marker rows. With a join, Spark would
    estimate their size from storage and broadcast them from the driver after the seven-window explode.
    """
    daily_table = _additive_table(warehouse, "trending_days", ["movie_id", "rated_on"])
    window_starts = F.explode(
        F.sequence(F.date_sub("rated_on", TRENDING_WINDOW_DAYS - 1), F.col("rated_on"))
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        daily_table.merge(rating_totals(batch_df, "movie_id", rating_date()), label)
        updates = daily_table.batch(label)
        markers = updates.selectExpr("movie_id", "rated_on", "true AS touched")
        in_range = (
            F.col("rated_on")
            > updates.select(
                F.date_sub(F.min("rated_on"), TRENDING_WINDOW_DAYS)
            ).scalar()
        )
        totals = (
            daily_table.versions()
            .filter(in_range)
            .unionByName(markers, allowMissingColumns=True)
        )
        sums = (F.sum(name).alias(name) for name in ("n_ratings", "rating_sum"))
        window_totals = (
            totals.repartition(
                estimate_partitions(totals, TRENDING_WINDOW_DAYS * totals.count()),
                "movie_id",
            )
            .withColumn("window_start", window_starts)
            .groupBy("movie_id", "window_start")
            .agg(*sums, F.bool_or("touched").alias("touched"))
            .filter("touched")
            .drop("touched")
        )
        _trending_table(warehouse).merge(_rank_top_films(window_totals), label)

    on_time_df = valid_ratings(feed).filter(~_is_late())
    return start_job("trending-films", on_time_df, process_batch, warehouse, every)


def trending_films(warehouse: Warehouse) -> DataFrame:
    """Return the ten most-rated films in each seven-day sliding window."""
    mean = "rating_sum / n_ratings AS mean_rating"
    return (
        _trending_table(warehouse)
        .read()
        .selectExpr("window_start", "place", "movie_id", "n_ratings", mean)
    )


def _session_table(warehouse: Warehouse) -> MergedTable:
    merge_user_sessions = partial(
        merge_sessions,
        key="user_id",
        gap=SESSION_GAP_SECONDS,
        sums=["n_ratings", "rating_sum"],
    )
    return MergedTable(warehouse, "rating_sessions", ["user_id"], merge_user_sessions)


def group_sessions(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Sessionize the feed into ``rating_sessions``. A late rating can merge two existing sessions."""
    intervals = valid_ratings(feed).selectExpr(
        "user_id",
        "epoch_s AS first_s",
        "epoch_s AS last_s",
        "1 AS n_ratings",
        "rating AS rating_sum",
    )
    return start_job(
        "rating-sessions", intervals, _session_table(warehouse).merge, warehouse, every
    )


def rating_sessions(warehouse: Warehouse) -> DataFrame:
    """Return each user's rating sessions, split on inactivity gaps longer than 30 minutes."""
    mean = "rating_sum / n_ratings AS mean_rating"
    return (
        _session_table(warehouse)
        .read()
        .selectExpr("user_id", "first_s", "last_s", "n_ratings", mean)
    )
