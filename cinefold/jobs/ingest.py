"""Ingest raw files, routing accepted and rejected records to separate tables in a single pass."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.jobs.cleaning import validate_metadata_types
from cinefold.plans.metadata import clean_metadata
from cinefold.sources.csv_files import header_differences, scan_fact_csv, scan_text_csv
from cinefold.sources.inputs import (
    METADATA_FIELDS,
    RATING_FIELDS,
    RATING_HEADER,
    SCHEMAS,
)
from cinefold.sources.json_files import scan_json_records
from cinefold.sources.targets import LoadAudit
from cinefold.sources.warehouse import Route, Warehouse

RAW_PAGES = "raw_pages"
REJECTED_PAGES = "rejected_pages"
RAW_METADATA = "raw_metadata"
REJECTED_METADATA = "rejected_metadata"
RATINGS = "ratings"
REJECTED_RATINGS = "rejected_ratings"

log = logging.getLogger(__name__)


class ExportLayoutError(ValueError):
    """Raised when the export's headers do not match the declared fields and no record is usable."""


def _build_routes(
    table: str, columns: Sequence[str], reject_table: str, reject_cols: Sequence[str]
) -> list[Route]:
    return [
        Route(reject_table, ~F.col("accepted"), ["file_name", *reject_cols]),
        Route(table, F.col("accepted"), ["file_name", *columns]),
    ]


def load_pages(path: str, warehouse: Warehouse, json_lines: bool = False) -> LoadAudit:
    """Load JSON records into ``raw_pages`` and record malformed files in ``rejected_pages``."""
    routes = _build_routes(RAW_PAGES, ["pos", "rec"], REJECTED_PAGES, ["bad_text"])
    return warehouse.write(
        scan_json_records(warehouse.spark, path, json_lines), routes, "replace"
    )[RAW_PAGES]


def load_metadata(
    path: str,
    warehouse: Warehouse,
    fields: Sequence[str] = METADATA_FIELDS,
    *,
    by_header: bool = False,
    must_fit: bool = False,
    strict: bool = False,
) -> LoadAudit:
    """Load export files into ``raw_metadata``, routing rejected records to ``rejected_metadata``.

    Logs a warning if a header differs from ``fields``. The load is aborted if ``must_fit`` is set and
    header mismatches leave no usable records, or if ``strict`` is set and a value fails type conversion.
    """

    def validate_load(rejected_df: DataFrame, raw_df: DataFrame) -> None:
        headers = rejected_df.unionByName(raw_df, allowMissingColumns=True).filter(
            "header IS NOT NULL"
        )
        if mismatch := headers.select(
            "file_name", "header", *header_differences(fields)
        ).first():
            details = f"{mismatch.file_name} has the columns {mismatch.header} and lacks {mismatch.missing_columns}."
            log.warning("Not all export files have the declared header. %s", details)
            if must_fit and (raw_df if by_header else clean_metadata(raw_df)).isEmpty():
                hint = "" if by_header else " Read the export by its header."
                raise ExportLayoutError(
                    f"No record of the export is usable. {details}{hint}"
                )
        if strict:
            validate_metadata_types(raw_df)

    scanned_df = scan_text_csv(warehouse.spark, path, fields, by_header=by_header)
    routes = _build_routes(
        RAW_METADATA,
        ["row_no", *fields, "header"],
        REJECTED_METADATA,
        ["header", "bad_text"],
    )
    return warehouse.write(scanned_df, routes, "replace", verify=validate_load)[
        RAW_METADATA
    ]


def with_file_id(df: DataFrame) -> DataFrame:
    """Add ``file_id``, a hash of ``file_path`` used to look up stored rows by source file."""
    return df.withColumn("file_id", F.xxhash64("file_path"))


def build_rating_routes() -> list[Route]:
    """Route accepted lines to ``ratings``. Rejects keep their source file and their block's byte offset."""
    reject_cols = ["file_id", "block_start", "bad_line"]
    return _build_routes(
        RATINGS, ["file_id", *RATING_FIELDS], REJECTED_RATINGS, reject_cols
    )


def append_rating_lines(scanned_df: DataFrame, warehouse: Warehouse) -> LoadAudit:
    """Append scanned rating lines to ``ratings`` and record rejected lines with their source file."""
    return warehouse.write(
        with_file_id(scanned_df).drop("file_path"), build_rating_routes(), "append"
    )[RATINGS]


def ensure_rating_tables(warehouse: Warehouse) -> None:
    """Create empty ``ratings`` and ``rejected_ratings`` tables if missing, so readers always find them."""
    if not warehouse.exists(RATINGS):
        location_fields = "file_name string, file_path string, block_start long"
        schema = f"{location_fields}, accepted boolean, {SCHEMAS['ratings']}, bad_line string"
        append_rating_lines(
            warehouse.spark.createDataFrame([], schema).limit(0), warehouse
        )


def load_ratings(
    path: str, warehouse: Warehouse, own_export: bool = False
) -> LoadAudit:
    """Append files to ``ratings`` in one load, without tracking processed files. Return the audit row."""
    scanned_df = scan_fact_csv(
        warehouse.spark, path, RATING_FIELDS, RATING_HEADER, own_export
    )
    return append_rating_lines(scanned_df, warehouse)
