"""Queries that profile the source data and check its quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.jobs import quality
from cinefold.operators import profile, rows
from cinefold.plans import reconciliation, wiki, wiki_profile
from cinefold.queries.catalog import Catalog
from cinefold.sources.inputs import read_input
from cinefold.sources.warehouse import Warehouse

_MIDDLE_RECORD_RANGE = (3600, 3605)


def _load_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return wiki_profile.extract_free_text(Catalog(spark, data_dir).records())


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all data quality checks as one job and return the number of findings per check."""
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return quality.quality_report(
        catalog.records(), catalog.export(), catalog.ratings(), warehouse
    )


def spot_check_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview records from the start, middle and end of the scraped data."""
    return rows.preview_rows(
        read_input(spark, data_dir, "wiki_records"), "pos", *_MIDDLE_RECORD_RANGE
    )


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the rating feed."""
    return rows.head_rows(read_input(spark, data_dir, "rating_feed"), "feed_no")


def tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five rows of the rating feed."""
    return rows.tail_rows(read_input(spark, data_dir, "rating_feed"), "feed_no")


def slice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a five-row slice of the rating feed at a fixed offset."""
    return rows.slice_rows(
        read_input(spark, data_dir, "rating_feed"), "feed_no", *_MIDDLE_RECORD_RANGE
    )


def sample_rows(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample five random rows from the metadata export."""
    return rows.sample_rows(Catalog(spark, data_dir).export(), 5, ["row_no"], seed)


def sample_ratings(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample five random ratings.

    The table has no primary key, so rows are identified by source file and row index.
    """
    key_cols = ["_metadata.file_name", "_metadata.file_size", "_metadata.row_index"]
    return rows.sample_rows(Catalog(spark, data_dir).ratings(), 5, key_cols, seed)


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and null count of each column in the metadata export and the ratings."""
    export_profile_df, ratings_profile_df = (
        profile.schema_profile(read_input(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("film_metadata", "ratings")
    )
    return export_profile_df.union(ratings_profile_df)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the cleaned pages."""
    return profile.null_profile(Catalog(spark, data_dir).pages())


def dedup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count film records before and after deduplicating by IMDb ID."""
    return profile.dedup_counts(
        wiki.filter_film_records(Catalog(spark, data_dir).records()), ["imdb_id"]
    )


def find_non_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find money, date and running time values that are not plain strings."""
    return wiki_profile.find_non_string_cells(_load_free_text(spark, data_dir))


def pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the money, date and running time values that match each known format."""
    return wiki_profile.format_coverage(_load_free_text(spark, data_dir))


def find_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find money, date and running time values that match no known format."""
    return wiki_profile.find_unmatched_texts(_load_free_text(spark, data_dir))


def text_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats observed in the free-text fields."""
    return wiki_profile.text_shapes(_load_free_text(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the adult flag, the video flag and the original language."""
    catalog = Catalog(spark, data_dir)
    return reconciliation.flag_frequencies(catalog.export(), catalog.movies())


def wiki_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: record keys added, removed or changed in frequency in later scrapes."""
    catalog = Catalog(spark, data_dir)
    return wiki_profile.key_drift(catalog.objects(), catalog.objects("wiki_updates"))


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values for each scraped key and each export field."""
    catalog = Catalog(spark, data_dir)
    return wiki_profile.field_cardinality(catalog.objects(), catalog.export())
