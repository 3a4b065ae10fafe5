"""Apply incremental updates to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.functions.variants import variant_to_string_array, variant_text_kind
from cinefold.jobs import upserts
from cinefold.jobs.cleaning import SCRAPED_PAGES, append_scrape
from cinefold.jobs.etl import MOVIES
from cinefold.jobs.film_store import FilmStore
from cinefold.operators.records import unpivot_table
from cinefold.plans import versions
from cinefold.plans.movies import build_movies
from cinefold.queries.catalog import Catalog, materialize_table
from cinefold.sources.deliveries import split_by_range
from cinefold.sources.inputs import RATING_FIELDS
from cinefold.sources.targets import create_table
from cinefold.sources.warehouse import Warehouse

NUM_BATCHES = 2


def upsert_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert wiki updates into the page table and return the latest version of each film."""
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    upserts.init_page_table(catalog.pages(), warehouse)
    for batch in split_by_range(
        catalog.table("wiki_updates"), "scrape_no", NUM_BATCHES
    ):
        upserts.upsert_pages(batch, warehouse)
    return upserts.page_table(warehouse).read().drop("scrape_no")


def upsert_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata table after applying inserts, updates and deletes."""
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    upserts.init_metadata_table(catalog.metadata(), warehouse)
    for batch in split_by_range(
        catalog.table("metadata_updates"), "update_no", NUM_BATCHES
    ):
        upserts.upsert_metadata(batch, warehouse)
    return (
        upserts.metadata_table(warehouse)
        .read()
        .filter("NOT removed")
        .drop("update_no", "removed")
    )


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rating feed and return the current rating for each user and film."""
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    upserts.upsert_ratings(catalog.ratings(), warehouse)
    for batch in split_by_range(catalog.table("rating_feed"), "feed_no", NUM_BATCHES):
        upserts.upsert_ratings(batch, warehouse)
    return upserts.rating_table(warehouse).read()


def refresh_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored film table after refreshing it with wiki and metadata updates."""
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    pages = catalog.pages()
    metadata = catalog.metadata()
    upserts.init_source_tables(pages, metadata, warehouse)
    create_table(
        build_movies(upserts.page_table(warehouse).read(), metadata), warehouse, MOVIES
    )
    upserts.refresh_movies(
        catalog.table("wiki_updates"), catalog.table("metadata_updates"), warehouse
    )
    return warehouse.read(MOVIES)


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films that a refresh adds, removes or changes, along with the changed columns."""
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    upserts.init_source_tables(catalog.pages(), catalog.metadata(), warehouse)
    previous_movies = upserts.build_current_movies(warehouse)
    upserts.upsert_sources(
        catalog.table("wiki_updates"), catalog.table("metadata_updates"), warehouse
    )
    return versions.catalog_changes(
        previous_movies, upserts.build_current_movies(warehouse)
    )


def metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the SCD Type 2 history of each film's title, budget and revenue."""
    catalog = Catalog(spark, data_dir)
    initial = versions.initial_metadata_versions(catalog.metadata())
    updates = versions.metadata_versions(catalog.table("metadata_updates"))
    return materialize_table(
        "metadata_history", versions.metadata_history(initial.unionByName(updates))
    )


def ratings_as_of_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating in the feed to its film's metadata as of the rating's arrival time."""
    feed = Catalog(spark, data_dir).table("rating_feed")
    return versions.ratings_as_of(feed, metadata_history(spark, data_dir))


def evolve_wiki_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the second scrape with schema evolution and return all extra columns, unpivoted.

    New keys that are sufficiently populated in that scrape become columns of the page table.
    """
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    append_scrape(catalog.records(), warehouse, 1)
    append_scrape(
        catalog.records("wiki_updates").selectExpr("scrape_no AS pos", "rec"),
        warehouse,
        2,
    )
    pages = warehouse.read(SCRAPED_PAGES)
    added_keys = [
        field.metadata["key"]
        for field in pages.schema
        if field.metadata.get("since") == 2
    ]
    value = F.col("value")
    return unpivot_table(pages, keep_nulls=True).select(
        *("delivery", "pos", "imdb_id", "title", "field"),
        F.col("field").isin(added_keys).alias("added"),
        F.when(F.isnotnull(value), variant_text_kind(value)).alias("kind"),
        variant_to_string_array(value).alias("entries"),
    )


def _create_film_store(catalog: Catalog) -> FilmStore:
    store = FilmStore(Warehouse.temporary(catalog.spark))
    store.rebuild(catalog.movies(), catalog.ratings())
    return store


def bucketed_movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-bucket films and ratings, then compute each film's rating counts without a shuffle."""
    return _create_film_store(Catalog(spark, data_dir)).movies_with_ratings()


def bucketed_ratings_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to the bucketed ratings, then join in each film's title and release date."""
    catalog = Catalog(spark, data_dir)
    store = _create_film_store(catalog)
    store.append_ratings(catalog.table("rating_feed").select(*RATING_FIELDS))
    return store.ratings_with("title", "release_date")
