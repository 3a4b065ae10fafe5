"""Validate and cast the all-string metadata export. ``row_no`` records the source row order."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.text import extract_entry_names
from cinefold.operators import casts
from cinefold.operators.columns import rename_columns, select_columns
from cinefold.operators.rows import dedup_keep_first, keep_where_equal
from cinefold.plans import rules

CLEAN_COLUMNS = ("row_no", *rules.METADATA_COLUMNS)
QUARANTINE_COLUMNS = ("row_no", "reason", "column_name", "raw_value", "raw")


@cache
def _first_invalid_field() -> Column:
    """Return the name of the first field that fails to cast, or null if none do."""
    return F.coalesce(
        *(
            F.when(
                casts.is_cast_failure(name, data_type, name in rules.REQUIRED_METADATA),
                name,
            )
            for name, data_type in rules.METADATA_TYPES.items()
        )
    )


def _cast_columns(raw: DataFrame) -> DataFrame:
    numeric_types = {
        name: data_type
        for name, data_type in rules.METADATA_TYPES.items()
        if data_type != "date"
    }
    return (
        raw.transform(casts.cast_numeric, numeric_types, errors="null")
        .transform(casts.cast_dates, "release_date", errors="null")
        .transform(casts.flag_to_boolean, "video")
        .transform(rename_columns, {"id": "kaggle_id"})
    )


def validate_metadata(raw: DataFrame) -> DataFrame:
    """Cast values where possible and add validation results to every row.

    ``reason`` is null for valid rows, otherwise ``adult``, ``corrupt`` or ``bad_value``. Invalid
    rows also have the offending ``column_name`` and ``raw_value``. ``raw`` holds the original row.
    """
    invalid_field = F.when(F.col("adult") == "False", _first_invalid_field()).otherwise(
        "adult"
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {name}" for name in ("adult", *rules.METADATA_TYPES)
    )
    reason = "CASE adult WHEN 'True' THEN 'adult' WHEN 'False' THEN 'bad_value' ELSE 'corrupt' END"
    validation_cols = {
        "reason": F.when(F.isnotnull("column_name"), F.expr(reason)),
        "raw_value": F.expr(f"CASE column_name {when_clauses} END"),
        "raw": F.struct(*raw.columns),
    }
    return _cast_columns(
        raw.withColumn("column_name", invalid_field).withColumns(validation_cols)
    )


def clean_metadata(raw: DataFrame) -> DataFrame:
    """Return typed rows that are marked non-adult and have no cast failures. Duplicates are kept."""
    valid = keep_where_equal(raw, "adult", "False").filter(
        F.isnull(_first_invalid_field())
    )
    return select_columns(_cast_columns(valid), CLEAN_COLUMNS)


def quarantine(raw: DataFrame) -> DataFrame:
    """Return the original rows rejected by ``clean_metadata``, with the rejection reason."""
    return (
        validate_metadata(raw)
        .filter("column_name IS NOT NULL")
        .select(*QUARANTINE_COLUMNS)
    )


def deduplicate_metadata(metadata: DataFrame) -> DataFrame:
    """Keep the first row in source order for each non-null ``kaggle_id``."""
    return dedup_keep_first(
        metadata.filter("kaggle_id IS NOT NULL"), ["kaggle_id"], ["row_no"]
    )


def film_genres(metadata: DataFrame) -> DataFrame:
    """Return ``kaggle_id, title, genres`` per film, with distinct genres in their original order."""
    genres = F.array_distinct(extract_entry_names(F.col("genres")))
    return deduplicate_metadata(metadata).select(
        "kaggle_id", "title", genres.alias("genres")
    )


def build_bridge_rows(metadata: DataFrame) -> DataFrame:
    """Explode list-like fields to ``kaggle_id, field, entry``, with each entry's first position as ``place``."""
    unpivoted = deduplicate_metadata(metadata).unpivot(
        "kaggle_id", list(rules.LIST_LIKE_FIELDS), "field", "text"
    )
    entries = F.posexplode(extract_entry_names(F.col("text"))).alias("index", "entry")
    return (
        unpivoted.select("kaggle_id", "field", entries)
        .groupBy("kaggle_id", "field", "entry")
        .agg((F.min("index") + 1).alias("place"))
    )
