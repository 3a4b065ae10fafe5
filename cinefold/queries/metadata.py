"""Queries that validate, cast and normalise the metadata export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.jobs import cleaning as jobs
from cinefold.operators import casts, checks, columns, rows
from cinefold.plans import metadata, reconciliation, rules
from cinefold.queries.catalog import Catalog, materialize_table
from cinefold.sources.warehouse import Warehouse


def clean_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed metadata after quarantining adult films, corrupt rows and rows that fail to cast."""
    warehouse = Warehouse.temporary(spark)
    jobs.store_clean_metadata(Catalog(spark, data_dir).export(), warehouse)
    return warehouse.read(jobs.CLEAN_METADATA)


def quarantine_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row rejected during cleaning, with the reason and the offending value."""
    quarantined_df = metadata.quarantine(Catalog(spark, data_dir).export())
    return materialize_table(jobs.QUARANTINED_METADATA, quarantined_df).drop("raw")


def find_out_of_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrupt export rows, whose adult flag is neither ``True`` nor ``False``."""
    return checks.find_out_of_domain(
        Catalog(spark, data_dir).export(), "adult", ["True", "False"]
    )


def keep_where_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the export to rows where ``adult`` is ``False`` and drop that column."""
    return rows.keep_where_equal(Catalog(spark, data_dir).export(), "adult", "False")


def flag_to_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the export's video flag to a boolean."""
    return casts.flag_to_boolean(
        Catalog(spark, data_dir).export().select("row_no", "video"), "video"
    )


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the export's budget, ID and popularity to numeric types, with null for invalid values."""
    column_types = {
        name: rules.METADATA_TYPES[name] for name in ("budget", "id", "popularity")
    }
    raw_df = Catalog(spark, data_dir).export().select("row_no", *column_types)
    return casts.cast_numeric(raw_df, column_types, errors="null")


def cast_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the export's ``release_date`` to a date, with null for invalid values."""
    raw_df = Catalog(spark, data_dir).export().select("row_no", "release_date")
    return casts.cast_dates(raw_df, "release_date", errors="null")


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows for films that belong to a collection."""
    films_df = (
        Catalog(spark, data_dir)
        .metadata()
        .select("row_no", "title", "belongs_to_collection")
    )
    return rows.drop_null_rows(films_df, "belongs_to_collection")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned metadata by film ID, keeping the first row."""
    return metadata.deduplicate_metadata(Catalog(spark, data_dir).metadata())


def prune_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the export columns that are at least 50% null."""
    return columns.prune_sparse_columns(
        Catalog(spark, data_dir).export(), 0.5, protect=["row_no"]
    )


def metadata_bridge_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the genre, company, country and language bridge tables and return their union."""
    warehouse = Warehouse.temporary(spark)
    fields = jobs.store_bridge_tables(Catalog(spark, data_dir).metadata(), warehouse)
    bridge_dfs = (
        warehouse.read(field).withColumn("field", F.lit(field)) for field in fields
    )
    return reduce(DataFrame.union, bridge_dfs).select(
        "kaggle_id", "field", "entry", "place"
    )


def duplicate_film_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of cleaned rows linked by shared IDs, directly or transitively."""
    return reconciliation.find_duplicate_clusters(Catalog(spark, data_dir).metadata())
