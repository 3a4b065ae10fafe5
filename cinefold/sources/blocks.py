"""Represent files as DataFrames of byte ranges that tasks read in parallel.

Spark's input splits ignore quoting and nesting, and their boundaries depend on cluster size. A *block*
is a fixed byte range instead: it can be scanned in one pass, analyzed in a DataFrame and then reread,
or be recorded as loaded. Tasks open files through Arrow file systems.

Compressed files are not splittable. A single task decompresses each one to shared scratch storage,
which is cheap compared with parsing, and its blocks then refer to the decompressed copy.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
import uuid
from codecs import BOM_UTF8
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from typing import Any
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinefold.functions.names import typed_literal
from cinefold.operators.skew import estimate_input_bytes
from cinefold.scratch import materialize, scratch_location, snapshot
from cinefold.sources.compression import DECOMPRESSORS, decompress
from cinefold.sources.filesystem import Location, get_scan_files

TASK_BYTES = 128 << 20

_READ_AHEAD_BYTES = 1 << 16
_FILE_COLUMNS = [f"_metadata.file_{name}" for name in ("path", "size")]


class OpenFile:
    """A random-access reader for a file opened in a task."""

    def __init__(self, stream: pa.NativeFile, name: str) -> None:
        self._stream = stream
        self._name = name
        self.size = stream.size()

    def read(self, start: int, end: int) -> bytes:
        """Read the byte range ``[start, end)``, stopping at EOF."""
        n_bytes = min(end, self.size) - start
        return self._stream.read_at(n_bytes, start) if n_bytes > 0 else b""

    def line_start(self, offset: int, limit: int | None = None) -> int:
        """Return the first line start at or after ``offset``, falling back to ``limit`` or EOF."""
        limit = self.size if limit is None else min(limit, self.size)
        for start in range(offset - 1, limit, _READ_AHEAD_BYTES) if offset else ():
            if (
                relative_offset := self.read(
                    start, min(start + _READ_AHEAD_BYTES, limit)
                ).find(b"\n")
                + 1
            ):
                return start + relative_offset
        return limit if offset else 0

    def lines(self, start: int, end: int) -> tuple[int, bytes]:
        """Return the offset and bytes of the complete lines that start in ``[start, end)``.

        Each line belongs to exactly one range.
        """
        offset = self.line_start(start, end)
        return offset, self.read(offset, self.line_start(end)) if offset < end else b""

    def unpacked(self) -> Iterator[bytes]:
        """Iterate over the decompressed content in chunks."""
        return decompress(self._stream, self._name)

    def measure(self, sink: pa.NativeFile | None = None) -> tuple[int, str]:
        """Return the size and SHA-256 of the decompressed content, also writing it to ``sink`` if given."""
        size, digest = 0, hashlib.sha256()
        for chunk in self.unpacked():
            size += len(chunk)
            digest.update(chunk)
            if sink is not None:
                sink.write(chunk)
        return size, digest.hexdigest()

    def tail(self) -> bytes:
        """Return the bytes after the last newline or, if there is none, the whole file without its BOM."""
        chunks = deque()
        ends = iter(range(self.size, 0, -_READ_AHEAD_BYTES))
        while not (chunks and b"\n" in chunks[0]) and (end := next(ends, 0)):
            chunks.appendleft(self.read(max(end - _READ_AHEAD_BYTES, 0), end))
        _, newline, tail = b"".join(chunks).rpartition(b"\n")
        return tail if newline else tail.removeprefix(BOM_UTF8)


def is_compressed(file_name: Column | str) -> Column:
    return F.regexp_like(file_name, F.lit(rf"\.({'|'.join(DECOMPRESSORS)})\z"))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_path, file_size, file_name, address`` for a path or glob without opening any file."""
    scan = spark.read.format("binaryFile").load(path)
    # Spark lists empty files but never scans them.
    file_sizes = scan.select(*_FILE_COLUMNS).union(
        get_scan_files(scan).withColumn("file_size", F.lit(0))
    )
    file_sizes = file_sizes.coalesce(spark.sparkContext.defaultParallelism)
    return add_file_metadata(
        file_sizes.groupBy("file_path").agg(F.max("file_size").alias("file_size")), path
    )


def watch_files(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Return a stream of ``file_path, file_size`` for files arriving in ``folder``."""
    # By default Spark skips files whose timestamp is a week older than the newest file's.
    reader = spark.readStream.format("binaryFile").options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    schema = "path string, modificationTime timestamp, length long, content binary"
    return reader.schema(schema).load(folder).select(*_FILE_COLUMNS)


def add_file_metadata(files: DataFrame, path: str) -> DataFrame:
    """Add ``file_name`` and ``address`` (the URI with ViewFS mounts resolved) for files under ``path``."""
    spark = files.sparkSession
    name = F.substring_index("file_path", "/", -1)
    address = F.col("file_path")
    if Location(spark, path).is_mounted():
        folder = F.regexp_replace("file_path", r"/[^/]*\z", "")
        folders = (row[0] for row in files.select(folder).distinct().collect())
        resolved_uris = {uri: Location(spark, unquote(uri)).uri() for uri in folders}
        address = F.concat_ws(
            "/", typed_literal(resolved_uris, "map<string,string>")[folder], name
        )
    return files.withColumns({"file_name": name, "address": address})


def list_compressed_files(spark: SparkSession, path: str) -> DataFrame | None:
    """List non-empty compressed files as in ``list_files``, or return None. The check runs no Spark job."""
    scan = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*.{{{','.join(DECOMPRESSORS)}}}"
    )
    return (
        add_file_metadata(scan.select(*_FILE_COLUMNS), path)
        if estimate_input_bytes(scan)
        else None
    )


def decompress_files(files: DataFrame, folder: Location) -> DataFrame:
    """Decompress ``files`` into a new shared directory, each within a single task.

    In the result, ``address`` and ``file_size`` describe the copy, and ``fingerprint`` is its SHA-256.
    Each task attempt writes to a unique name, so partial output from a failed attempt is never read.
    """
    folder.make_folder()
    uri = folder.uri()

    def write_decompressed(file: OpenFile, _: Row) -> Iterator[tuple[str, int, str]]:
        (fs, root), name = resolve_filesystem(uri), uuid.uuid4().hex
        with fs.open_output_stream(f"{root}/{name}") as sink:
            size, fingerprint = file.measure(sink)
        yield f"{uri}/{name}", size, fingerprint

    copies = map_blocks(
        _repartition_whole_files(files),
        write_decompressed,
        "copy string, size long, fingerprint string",
    )
    decompressed_files = copies.withColumns(
        {"address": F.col("copy"), "file_size": F.col("size")}
    )
    return materialize(decompressed_files.select(*files.columns, "fingerprint"))


def read_compressed_lines(files: DataFrame, delimiter: str) -> DataFrame:
    """Decompress ``files`` on the fly into ``file_name, file_path, block_start, value`` rows.

    ``delimiter`` is the regex separating values, and ``block_start`` is an offset in decompressed bytes.
    """
    chunks = map_blocks(
        _repartition_whole_files(files), _iter_line_chunks, "start long, text binary"
    )
    lines = F.explode(F.split(F.col("text").cast("string"), delimiter))
    return chunks.select(
        "file_name",
        "file_path",
        F.col("start").alias("block_start"),
        lines.alias("value"),
    )


def _repartition_whole_files(files: DataFrame) -> DataFrame:
    return repartition_blocks(
        files.selectExpr("*", "0L AS block_start", "file_size AS block_end")
    )


def _iter_line_chunks(file: OpenFile, _: Row) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, chunk)`` for line-aligned decompressed chunks, stripping any leading BOM."""

    def iter_aligned_chunks() -> Iterator[bytes]:
        buffer = []
        for chunk in file.unpacked():
            complete_lines, newline, remainder = chunk.rpartition(b"\n")
            if newline:
                yield b"".join([*buffer, complete_lines, newline])
                buffer = []
            buffer.append(remainder)
        yield b"".join(buffer)

    offset = 0
    for text in iter_aligned_chunks():
        yield offset, text if offset else text.removeprefix(BOM_UTF8)
        offset += len(text)


def split_files_by_size(
    spark: SparkSession, path: str, block_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return a whole-text scan of uncompressed files that fit in one block, and blocks for the rest.

    Blocks have the ``list_files`` columns plus ``block_start`` and ``block_end``. Compressed files are
    always treated as large, since their size is a poor estimate of the decompressed size.
    """
    text_scan = spark.read.text(path, wholetext=True)
    compressed_files = list_compressed_files(spark, path)
    if compressed_files is None and estimate_input_bytes(text_scan) <= block_bytes:
        return text_scan, None
    files = list_files(spark, path).where(
        (F.col("file_size") > block_bytes) & ~is_compressed("file_name")
    )
    if compressed_files is not None:
        files = files.unionByName(
            decompress_files(compressed_files, scratch_location(spark, "plain")).drop(
                "fingerprint"
            )
        )
    starts = F.expr(
        f"explode(sequence(0L, greatest(file_size - 1, 0), {block_bytes:d}))"
    )
    ends = F.least(F.col("block_start") + block_bytes, "file_size")
    is_small_file = (F.col("_metadata.file_size") <= block_bytes) & ~is_compressed(
        "_metadata.file_name"
    )
    return text_scan.where(is_small_file), files.withColumn(
        "block_start", starts
    ).withColumn("block_end", ends)


def repartition_blocks(blocks: DataFrame) -> DataFrame:
    """Repartition blocks based on the total bytes they cover, which Spark cannot infer from row sizes."""
    block_snapshot = snapshot(
        blocks, size=F.expr("zeroifnull(sum(block_end - block_start))")
    )
    n_partitions = min(
        block_snapshot.rows, blocks.sparkSession.sparkContext.defaultParallelism
    )
    n_partitions = max(
        n_partitions, math.ceil(block_snapshot.figures["size"] / TASK_BYTES), 1
    )
    return block_snapshot.data.repartition(n_partitions, "address", "block_start")


def map_blocks(
    blocks: DataFrame,
    func: Callable[[OpenFile, Row], Iterable[tuple[Any, ...]]],
    result_schema: str,
) -> DataFrame:
    """Emit one row per result of ``func(file, block)``: the block's columns, then ``result_schema``."""
    schema = StructType(
        [*blocks.schema, *StructType.fromDDL(result_schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs_cache = {}
        for block in (
            Row(**values) for batch in batches for values in batch.to_pylist()
        ):
            folder, _, name = block.address.rpartition("/")
            fs, root = fs_cache.get(folder) or fs_cache.setdefault(
                folder, resolve_filesystem(folder)
            )
            with fs.open_input_file(f"{root}/{unquote(name)}") as stream:
                for result in func(OpenFile(stream, unquote(name)), block):
                    yield pa.record_batch(
                        [[value] for value in (*block, *result)], schema=arrow_schema
                    )

    return blocks.mapInArrow(process_partition, schema)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop directory URI to an Arrow file system and path."""
    return FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", uri), safe=string.punctuation)
    )
