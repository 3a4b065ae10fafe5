"""Replay the input tables through the streaming jobs, stopping and restarting partway through."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cinefold.jobs.ingest import RATINGS
from cinefold.plans import rules
from cinefold.plans.ratings import rating_counts
from cinefold.queries.catalog import Catalog
from cinefold.scratch import scratch_location
from cinefold.sources.deliveries import (
    replace_file_name_with_number,
    split_by_range,
    unpack_files,
)
from cinefold.sources.inputs import read_input
from cinefold.sources.warehouse import Warehouse
from cinefold.streaming import catalog as catalog_jobs
from cinefold.streaming import ratings as rating_jobs
from cinefold.streaming.runner import replay


def _replay_inputs(
    job: Callable[..., StreamingQuery],
    warehouse: Warehouse,
    data_dir: str,
    *table_names: str,
) -> Warehouse:
    tables = [read_input(warehouse.spark, data_dir, name) for name in table_names]
    replay(partial(job, warehouse=warehouse), tables)
    return warehouse


def _replay_rating_feed(
    job: Callable[..., StreamingQuery], spark: SparkSession, data_dir: str
) -> Warehouse:
    return _replay_inputs(job, Warehouse.temporary(spark), data_dir, "rating_feed")


def stream_ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each file in a watched directory exactly once and return the ratings table."""
    warehouse = Warehouse.temporary(spark)
    landing_dir = scratch_location(spark, "inbox")
    for files in split_by_range(
        read_input(spark, data_dir, "rating_files"), "file_no", 2
    ):
        rating_jobs.load_rating_files(
            unpack_files(files, landing_dir, "csv"), warehouse
        ).awaitTermination()
    return replace_file_name_with_number(warehouse.read(RATINGS)).drop("file_id")


def stream_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the rating feed to the stored counts and return each film's counts per rating value."""
    warehouse = Warehouse.temporary(spark)
    counts = rating_jobs.count_table(warehouse)
    counts.create(rating_counts(read_input(spark, data_dir, "ratings")))
    _replay_inputs(rating_jobs.count_ratings, warehouse, data_dir, "rating_feed")
    return counts.read()


def stream_dedup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the rating feed and enrich each rating with its film's title."""
    job = partial(
        rating_jobs.dedup_ratings, metadata=Catalog(spark, data_dir).metadata()
    )
    return _replay_rating_feed(job, spark, data_dir).read(rating_jobs.UNIQUE_RATINGS)


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by film and event date, tracking late arrivals separately."""
    return rating_jobs.daily_ratings(
        _replay_rating_feed(rating_jobs.count_daily, spark, data_dir)
    )


def stream_trending_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-rated films in each seven-day window of the feed."""
    return rating_jobs.trending_films(
        _replay_rating_feed(rating_jobs.chart_trending, spark, data_dir)
    )


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the rating feed by user."""
    return rating_jobs.rating_sessions(
        _replay_rating_feed(rating_jobs.group_sessions, spark, data_dir)
    )


def stream_clean_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stream of scraped pages, keeping the first record for each film."""
    warehouse = _replay_inputs(
        catalog_jobs.clean_scrape, Warehouse.temporary(spark), data_dir, "wiki_records"
    )
    films = catalog_jobs.scraped_film_table(warehouse).read()
    return films.select(
        "pos", "imdb_id", "url", "title", *rules.PARSED_COLUMNS, "director"
    )


def stream_movies_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film table after upserting the wiki and metadata update streams."""
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    catalog_jobs.init_live_movies(catalog.pages(), catalog.metadata(), warehouse)
    _replay_inputs(
        catalog_jobs.update_movies,
        warehouse,
        data_dir,
        "wiki_updates",
        "metadata_updates",
    )
    return catalog_jobs.read_live_movies(warehouse)
