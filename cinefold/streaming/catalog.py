"""Streaming jobs for scraped pages and export rows. ``every`` is the trigger interval (see ``start_job``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinefold.jobs import upserts
from cinefold.operators.records import RECORD_TYPE, parse_json, parse_records
from cinefold.operators.rows import dedup_keep_first
from cinefold.operators.skew import shuffle_partitions
from cinefold.parallel import run_concurrently
from cinefold.plans import versions, wiki
from cinefold.plans.rules import MOVIE_COLUMNS
from cinefold.scratch import snapshot
from cinefold.sources.merged_table import MergedTable
from cinefold.sources.targets import LoadAudit
from cinefold.sources.warehouse import Warehouse
from cinefold.streaming.runner import start_job

UNREADABLE_PAGES = "unreadable_pages"


def scraped_film_table(warehouse: Warehouse) -> MergedTable:
    """Return the table of ``clean_wiki`` rows for the pages ingested so far."""
    return MergedTable(warehouse, "scraped_films", ["imdb_id"], wiki.first_per_film)


def clean_scrape(
    pages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Clean a stream of ``pos, rec`` rows, keeping each film's earliest record regardless of arrival order."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        malformed_df = parse_json(batch_df, "rec", "parsed", RECORD_TYPE).filter(
            "parsed IS NULL"
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(
                UNREADABLE_PAGES, malformed_df.drop("parsed"), label
            ),
            lambda: scraped_film_table(warehouse).merge(
                wiki.clean_pages(parse_records(batch_df)), label
            ),
        )

    return start_job("clean-scrape", pages, process_batch, warehouse, every)


def _film_table(warehouse: Warehouse) -> MergedTable:
    """Return the table of film rows and tombstones. The latest ``revision`` wins; ties go to the film row."""

    def keep_latest_revision(df: DataFrame) -> DataFrame:
        return dedup_keep_first(df, ["kaggle_id"], [F.desc("revision"), "deleted"])

    return MergedTable(warehouse, "live_movies", ["kaggle_id"], keep_latest_revision)


def _with_revision(df: DataFrame, revision: int, deleted: bool) -> DataFrame:
    return df.withColumns({"revision": F.lit(revision), "deleted": F.lit(deleted)})


def _title_index(warehouse: Warehouse) -> MergedTable:
    """Return the index of all ``(imdb_id, kaggle_id)`` pairs ever seen, used to match new pages to films."""
    return MergedTable(warehouse, "film_ids_by_title", ["imdb_id"], _select_id_pairs)


def _select_id_pairs(metadata: DataFrame) -> DataFrame:
    return metadata.select("imdb_id", "kaggle_id").dropna().distinct()


def init_live_movies(
    pages: DataFrame,
    metadata: DataFrame,
    warehouse: Warehouse,
    n_parts: int | None = None,
) -> LoadAudit:
    """Run the initial load of the page, metadata and film tables required by ``update_movies``.

    Source tables are hash-partitioned by key into ``n_parts`` partitions (default: the shuffle
    partition count), so each batch reads only the affected partitions.
    """
    n_parts = n_parts or shuffle_partitions(pages)
    upserts.init_source_tables(pages, metadata, warehouse, n_parts)
    _, audit = run_concurrently(
        warehouse.spark,
        lambda: _title_index(warehouse).create(
            _select_id_pairs(upserts.metadata_table(warehouse).read()), n_parts
        ),
        lambda: _film_table(warehouse).create(
            _with_revision(upserts.build_current_movies(warehouse), 0, False)
        ),
    )
    return audit


def update_movies(
    scrapes: DataFrame,
    exports: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the ``live_movies`` table from streams of new scrapes and export rows.

    Both streams feed a single query to avoid races between their batches. Only the films affected
    by a batch are rebuilt; any that are missing from the rebuilt result are deleted.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_scrapes = batch_df.filter("scrape_no IS NOT NULL").selectExpr(
            *scrapes.columns
        )
        new_exports = batch_df.filter("update_no IS NOT NULL").selectExpr(
            *exports.columns
        )
        upserts.upsert_sources(new_scrapes, new_exports, warehouse, label)
        _rebuild_affected_films(warehouse, label)

    updates = scrapes.unionByName(exports, allowMissingColumns=True)
    return start_job("live-movies", updates, process_batch, warehouse, every)


def _rebuild_affected_films(warehouse: Warehouse, label: str) -> None:
    pages = upserts.page_table(warehouse)
    metadata = upserts.metadata_table(warehouse)
    index = _title_index(warehouse)
    index.merge(metadata.batch(label), label)
    page_matches = index.lookup(pages.batch(label))
    film_ids = snapshot(
        metadata.batch(label)
        .select("kaggle_id")
        .union(page_matches.select("kaggle_id"))
    )
    affected_metadata = snapshot(metadata.lookup(film_ids.data))
    film_ids.release()

    films = _film_table(warehouse)
    revision = len(warehouse.history(films.name))
    rebuilt_df = versions.current_movies(
        pages.lookup(affected_metadata.data), affected_metadata.data
    )
    tombstones = _with_revision(
        affected_metadata.data.select("kaggle_id"), revision, True
    )
    films.merge(
        _with_revision(rebuilt_df, revision, False).unionByName(
            tombstones, allowMissingColumns=True
        ),
        label,
    )
    affected_metadata.release()


def read_live_movies(warehouse: Warehouse) -> DataFrame:
    """Read the current film table, excluding deleted films."""
    return (
        _film_table(warehouse).read().filter("NOT deleted").selectExpr(*MOVIE_COLUMNS)
    )
