"""Incrementally upsert new scrapes, exports and ratings into warehouse tables.

Merges are idempotent and order-independent: the latest version of each record is always retained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cinefold.jobs.etl import MOVIES
from cinefold.jobs.ingest import RAW_METADATA, RAW_PAGES
from cinefold.parallel import run_concurrently
from cinefold.plans import ratings, versions
from cinefold.plans.metadata import clean_metadata
from cinefold.plans.wiki import clean_wiki
from cinefold.sources.inputs import RATING_FIELDS
from cinefold.sources.merged_table import MergedTable
from cinefold.sources.targets import LoadAudit
from cinefold.sources.warehouse import Warehouse

IGNORED_METADATA = "ignored_metadata_updates"
INVALID_RATINGS = "invalid_ratings"


def page_table(warehouse: Warehouse) -> MergedTable:
    """Return the table holding the latest cleaned page for each film."""
    return MergedTable(warehouse, "current_pages", ["imdb_id"], versions.newest_pages)


def metadata_table(warehouse: Warehouse) -> MergedTable:
    """Return the table holding the latest export row or ``removed`` tombstone for each film."""
    return MergedTable(
        warehouse, "current_metadata", ["kaggle_id"], versions.newest_metadata
    )


def rating_table(warehouse: Warehouse) -> MergedTable:
    """Return the table holding the current rating for each user and film."""
    return MergedTable(
        warehouse, "current_ratings", ["user_id", "movie_id"], ratings.current_ratings
    )


def rater_sketch_table(warehouse: Warehouse) -> MergedTable:
    """Return the table of rater sketches per film and per year, accumulated across all loads."""
    return MergedTable(
        warehouse, "rater_sketches", ["grain", "group_id"], ratings.merge_rater_sketches
    )


def init_page_table(
    pages: DataFrame, warehouse: Warehouse, n_partitions: int | None = None
) -> LoadAudit:
    """Initialize the page table from ``clean_wiki`` output."""
    return page_table(warehouse).create(
        versions.initial_page_versions(pages), n_partitions
    )


def init_metadata_table(
    metadata: DataFrame, warehouse: Warehouse, n_partitions: int | None = None
) -> LoadAudit:
    """Initialize the metadata table with the first ``clean_metadata`` row for each film."""
    return metadata_table(warehouse).create(
        versions.initial_metadata_versions(metadata), n_partitions
    )


def init_source_tables(
    pages: DataFrame,
    metadata: DataFrame,
    warehouse: Warehouse,
    n_partitions: int | None = None,
) -> list[LoadAudit]:
    """Initialize the page and metadata tables, partitioned by key if ``n_partitions`` is set."""
    return run_concurrently(
        warehouse.spark,
        lambda: init_page_table(pages, warehouse, n_partitions),
        lambda: init_metadata_table(metadata, warehouse, n_partitions),
    )


def upsert_pages(
    updates: DataFrame,
    warehouse: Warehouse,
    label: str | None = None,
    corrected: bool = False,
) -> LoadAudit:
    """Upsert new scrapes (``scrape_no, scraped_at, rec``) into the page table."""
    return page_table(warehouse).merge(
        versions.page_versions(updates, corrected), label
    )


def upsert_metadata(
    updates: DataFrame, warehouse: Warehouse, label: str | None = None
) -> LoadAudit:
    """Upsert new export rows into the metadata table and quarantine the unusable ones."""
    audit, _ = run_concurrently(
        warehouse.spark,
        lambda: metadata_table(warehouse).merge(
            versions.metadata_versions(updates), label
        ),
        lambda: warehouse.append(
            IGNORED_METADATA, versions.ignored_metadata_updates(updates), label
        ),
    )
    return audit


def upsert_sources(
    page_updates: DataFrame,
    metadata_updates: DataFrame,
    warehouse: Warehouse,
    label: str | None = None,
    corrected: bool = False,
) -> list[LoadAudit]:
    """Upsert a batch of page updates and a batch of metadata updates concurrently."""
    return run_concurrently(
        warehouse.spark,
        lambda: upsert_pages(page_updates, warehouse, label, corrected),
        lambda: upsert_metadata(metadata_updates, warehouse, label),
    )


def upsert_ratings(
    updates: DataFrame, warehouse: Warehouse, label: str | None = None
) -> LoadAudit:
    """Upsert ratings into ``current_ratings`` and quarantine the invalid ones.

    The first call creates the table.
    """
    updates = updates.select(*RATING_FIELDS)
    audit, _ = run_concurrently(
        warehouse.spark,
        lambda: rating_table(warehouse).merge(updates, label),
        lambda: warehouse.append(
            INVALID_RATINGS, ratings.invalid_ratings(updates), label
        ),
    )
    return audit


def add_rater_sketches(
    ratings_df: DataFrame, warehouse: Warehouse, label: str | None = None
) -> LoadAudit:
    """Merge a batch of ratings into the sketches. ``label`` prevents double counting on replay."""
    return rater_sketch_table(warehouse).merge(
        ratings.rater_sketches(ratings_df), label
    )


def build_current_movies(warehouse: Warehouse) -> DataFrame:
    """Build the film table from the current page and metadata tables."""
    return versions.current_movies(
        page_table(warehouse).read(), metadata_table(warehouse).read()
    )


def refresh_movies(
    page_updates: DataFrame,
    metadata_updates: DataFrame,
    warehouse: Warehouse,
    corrected: bool = False,
) -> LoadAudit:
    """Upsert the updates and overwrite ``movies``. On failure, the previous table remains readable.

    The first refresh after each ``run_etl`` reinitializes the page and metadata tables from the raw tables.
    """
    if warehouse.exists(RAW_PAGES):
        label = f"from-{warehouse.current(RAW_PAGES)[0].label}"
        pages = versions.initial_page_versions(
            clean_wiki(warehouse.read(RAW_PAGES), corrected=corrected)
        )
        metadata = versions.initial_metadata_versions(
            clean_metadata(warehouse.read(RAW_METADATA))
        )
        warehouse.replace(page_table(warehouse).name, pages, label)
        warehouse.replace(metadata_table(warehouse).name, metadata, label)
    upsert_sources(page_updates, metadata_updates, warehouse, corrected=corrected)
    return warehouse.replace(MOVIES, build_current_movies(warehouse))
