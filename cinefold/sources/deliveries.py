"""Helpers for staging raw files and batching rows that arrive in a known order."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.patterns import extract_first_match
from cinefold.sources.blocks import resolve_filesystem
from cinefold.sources.filesystem import Location


def unpack_files(files: DataFrame, folder: Location, extension: str) -> str:
    """Write each ``(file_no, content)`` row, byte for byte, as ``<folder>/<file_no>.<extension>``.

    All writes run on executors through Arrow file systems. Files are renamed into place only when
    complete and are never overwritten, so task retries and streaming readers are safe. The job fails
    if an executor cannot access the directory. Extensions ending in ``gz``, ``bz2`` or ``zst`` enable
    compression. Returns the directory path.
    """
    folder.make_folder()
    uri = folder.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(uri)
        if fs.get_file_info(root).type != FileType.Directory:
            raise FileNotFoundError(f"This executor does not share the folder {uri}.")
        for batch in batches:
            for file_no, content in zip(batch["file_no"].to_pylist(), batch["content"]):
                final_path = f"{root}/{file_no}.{extension}"
                temp_path = f"{root}/.{uuid.uuid4().hex}.{extension}"
                if not fs.get_file_info(final_path).is_file:
                    with fs.open_output_stream(temp_path) as stream:
                        stream.write(content.as_buffer())
                    fs.move(temp_path, final_path)
            yield batch.select(["file_no"])

    written_files = files.select("file_no", "content").mapInArrow(
        write_partition, "file_no bigint"
    )
    written_files.write.format("noop").mode("append").save()
    return folder.path


def extract_file_number(file_name: Column) -> Column:
    """Extract the first number in a file name (12 for ``12.csv`` or ``pages-12.json``), or null."""
    return extract_first_match(file_name, r"(?:\A-)?\d+").try_cast("bigint")


def with_file_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``value`` from a text scan or blocks, with the file number, name, path and block offset."""
    if "block_start" not in df.columns:
        metadata_exprs = (
            "_metadata.file_name",
            "_metadata.file_path",
            "_metadata.file_block_start AS block_start",
        )
        df = df.selectExpr("*", *metadata_exprs)
    file_no = extract_file_number(F.col("file_name")).alias("file_no")
    return df.select(
        "value", file_no, "file_name", "file_path", "block_start", *extra_columns
    )


def replace_file_name_with_number(df: DataFrame) -> DataFrame:
    """Replace the ``file_name`` column with ``file_no``."""
    numbered_df = df.withColumn("file_name", extract_file_number(F.col("file_name")))
    return numbered_df.withColumnRenamed("file_name", "file_no")


def split_by_range(df: DataFrame, sequence_col: str, n_batches: int) -> list[DataFrame]:
    """Split ``df`` into ``n_batches`` consecutive batches by a non-null sequence number.

    Every row is in exactly one batch. Each batch is a range filter that is pushed down to the scan.
    """
    low, high = df.agg(
        F.zeroifnull(F.min(sequence_col)), F.zeroifnull(F.max(sequence_col))
    ).first()
    starts = [low + (high - low) * index // n_batches for index in range(n_batches)]
    end_filters = [F.col(sequence_col) < start for start in starts[1:]] + [F.lit(True)]
    return [
        df.filter((F.col(sequence_col) >= start) & end_filter)
        for start, end_filter in zip(starts, end_filters)
    ]
