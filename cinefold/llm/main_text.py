"""Extract the main text of web pages by removing boilerplate repeated across a host's pages.

The visible text of a host's pages is concatenated into one stream of words and markup tokens, and a
suffix array finds the long substrings that distinct pages share. Articles get copied too, so a
repeated block is boilerplate only if its template slot nearly always holds repeated text, or if most
of the host's pages contain it. The article is then the region of the page with the most words left.
Markup also informs that choice and removes boilerplate that never repeats, such as reader comments or
the menu of a single-page host, but an element enclosing the article never causes its removal.

A large host is split into partitions, each with its own suffix array. A passage may repeat across the
host without repeating in any one partition, so all passage counts are aggregated in hash shards. To
keep that shuffle small, short hash prefixes are counted first to prune candidates: a passage is no more
frequent than its prefix (Park, Chen and Yu, SIGMOD 1995). The result matches that of a single suffix
array over the whole host.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinefold.functions.names import column
from cinefold.llm.arrays import find_runs, hash_to_range
from cinefold.llm.host_part import (
    Counts,
    HostPartition,
    BoilerplateThresholds,
    pack_blocks,
)
from cinefold.llm.html_blocks import read_pages
from cinefold.llm.words import make_text_udf
from cinefold.operators.skew import salted_join, shuffle_partitions
from cinefold.scratch import snapshot

HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
)

MAX_BROADCAST_ROWS = 1_000_000
# Duplicates of a page go to the same partition, unless they would fill more than this share of it.
DUPLICATE_SKEW_SHARE = 0.25
PARTITIONS_PER_TASK = 8

# A passage is frequent if it appears on at least ``min_pages`` pages.
_HOST_COLUMNS = ("host", "n_parts", "min_pages")
# Each row packs the counts of ``size`` passages for the shuffle from a partition to a shard or back.
_PACKED_COUNTS_SCHEMA = (
    "host long, floor long, part long, shard long, size long, counts binary"
)
_SLOT_COLUMNS = ("slot", "n_words", "n_repeated", "n_open", "n_both")


def extract_main_text(
    pages: DataFrame,
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
    *,
    part_pages: int = 2_000,
    part_bytes: int = 8 << 20,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return one row per page: ``id, url, text, n_repeated_words, n_furniture_words``.

    ``text`` is the retained blocks in page order, joined by a space. ``n_repeated_words`` counts the
    words removed as repeated, and ``n_furniture_words`` those removed only due to markup or nesting.

    A task holds about ``part_pages`` pages or ``part_bytes`` of HTML at a time. Neither changes the
    result, because all counts are aggregated over the whole host.

    Null, empty and wordless pages produce empty text, and empty input produces no rows. Pages
    without a host are grouped as one host. Pages with identical HTML count once, so duplicate pages
    and rows keep their text. If two regions tie, the earlier is the article; slots that tie
    both belong to it. A very long page is never split, and takes about twenty times its size in
    task memory. Other columns of ``pages`` are ignored.
    """
    page_id = column(id_col)
    url = column(url_col)
    html = column(html_col)
    host = F.xxhash64(
        F.coalesce(F.lower(F.regexp_extract(url, HOST_PATTERN, 1)), F.lit(""))
    )
    keyed_pages = pages.select(
        *(
            page_id.alias("id"),
            url.alias("url"),
            html.alias("html"),
            host.alias("host"),
        ),
        F.xxhash64(host, html).alias("content"),
        F.xxhash64(page_id, url, html).alias("ticket"),
    )
    partitioned, n_tasks = _assign_partitions(
        keyed_pages, thresholds, part_pages, part_bytes
    )
    template = partitioned.selectExpr(
        "id", "url", "'' AS text", "0L AS n_repeated_words", "0L AS n_furniture_words"
    )
    blocks = make_text_udf(_parse_pages, "blocks: struct<data: binary, size: bigint>")(
        F.col("html")
    )["blocks"]
    small_host_pages, large_host_pages = (
        partitioned.where(condition).withColumn("blocks", blocks).drop("html")
        for condition in ("n_parts IS NULL", "n_parts IS NOT NULL")
    )
    schema = template.schema.toNullable()
    hosts = small_host_pages.repartition(n_tasks, "host").groupBy("host")
    cleaned = hosts.applyInArrow(
        lambda group: _clean_whole_host(group, thresholds), schema
    )
    return cleaned.union(
        _clean_split_hosts(large_host_pages, thresholds, part_bytes, n_tasks, schema)
    )


def _parse_pages(pages: list[bytes]) -> dict[str, pa.Array]:
    htmls = (page.decode(errors="replace") for page in pages)
    return {"blocks": pa.array([pack_blocks(blocks) for blocks in read_pages(htmls)])}


def _assign_partitions(
    pages: DataFrame,
    thresholds: BoilerplateThresholds,
    part_pages: int,
    part_bytes: int,
) -> tuple[DataFrame, int]:
    """Assign a ``part`` to each page of a large host, and return the pages and the total number of tasks needed.

    Heavily duplicated pages are spread across partitions to avoid skew; ``speaks`` marks their representative.
    """
    load = F.greatest(
        F.count("*") / part_pages, F.sum(F.octet_length("html")) / part_bytes
    )
    stats = load.cast("decimal(28, 12)").alias("load"), F.min("ticket").alias("speaker")
    stats_snapshot = snapshot(
        pages.groupBy("host", "content").agg(*stats), load=F.sum("load")
    )
    content_stats = stats_snapshot.data
    n_tasks = math.ceil((stats_snapshot.figures["load"] or 0) / PARTITIONS_PER_TASK)
    min_pages, min_share = thresholds.repeated
    hosts = content_stats.groupBy("host").agg(
        F.ceil(F.sum("load")).cast("long").alias("n_parts"),
        F.greatest(F.lit(min_pages), F.ceil(F.count("*") * min_share)).alias(
            "min_pages"
        ),
    )
    large_hosts = hosts.where("n_parts > 1")
    skewed_content = content_stats.where(F.col("load") > DUPLICATE_SKEW_SHARE).select(
        "content", "speaker"
    )
    for key, stats in (
        ("host", snapshot(large_hosts)),
        ("content", snapshot(skewed_content)),
    ):
        if stats.rows <= MAX_BROADCAST_ROWS:
            pages = pages.join(F.broadcast(stats.data), key, "left")
        else:
            pages = salted_join(pages, stats.data, key, by="ticket", how="left")
    partitioned = pages.selectExpr(
        *(*_HOST_COLUMNS, "id", "url", "html", "content"),
        "pmod(if(speaker IS NULL, content, ticket), n_parts) AS part",
        "coalesce(speaker = ticket, true) AS speaks",
    )
    return partitioned, max(n_tasks, shuffle_partitions(pages))


def _clean_whole_host(pages: pa.Table, thresholds: BoilerplateThresholds) -> pa.Table:
    host, (min_pages, min_share) = HostPartition(pages, thresholds), thresholds.repeated
    frequent_passages = host.find_passages(
        max(min_pages, math.ceil(host.counted.sum() * min_share))
    )
    witness_counts = host.count_witnesses(frequent_passages)
    return host.clean(witness_counts, host.count_slots(witness_counts))


def _clean_split_hosts(
    pages: DataFrame,
    thresholds: BoilerplateThresholds,
    part_bytes: int,
    n_tasks: int,
    schema: StructType,
) -> DataFrame:
    """Run the steps of ``_clean_whole_host``, aggregating the counts across partitions after each step.

    All steps form one query plan and reuse the same shuffle, so the pages are parsed and shuffled once.
    """
    partitions = pages.repartition(n_tasks, "host", "part").groupBy("host", "part")
    packed_schema = StructType.fromDDL(_PACKED_COUNTS_SCHEMA)

    def map_partitions(
        func: Callable[..., pa.Table],
        out_schema: StructType,
        stats_df: DataFrame | None,
    ) -> DataFrame:
        if stats_df is None:
            return partitions.applyInArrow(lambda group: func(group), out_schema)
        empty_table = to_arrow_schema(out_schema).empty_table()
        cogrouped = partitions.cogroup(
            stats_df.repartition(n_tasks, "host", "part").groupBy("host", "part")
        )
        return cogrouped.applyInArrow(
            lambda group, stats: func(group, stats) if len(group) else empty_table,
            out_schema,
        )

    def count_by_host(
        func: Callable[..., Counts],
        stats_df: DataFrame | None = None,
        min_count: int = 0,
    ) -> DataFrame:
        """Return host totals for each partition's passages that reach ``min_count`` (``min_pages`` if 0)."""

        def emit_partial_counts(group: pa.Table, *stats: pa.Table) -> pa.Table:
            counts = func(HostPartition(group, thresholds), *map(_unpack_counts, stats))
            host, n_parts, min_pages, part = (
                group[name][0].as_py() for name in (*_HOST_COLUMNS, "part")
            )
            shards = hash_to_range(counts["passage"].view(np.uint64), n_parts)
            return _pack(
                counts,
                "shard",
                shards,
                host=host,
                floor=min_count or min_pages,
                part=part,
            )

        partials = map_partitions(
            emit_partial_counts, packed_schema, stats_df
        ).repartition(n_tasks, "host", "shard")
        return partials.groupBy("host", "shard").applyInArrow(
            _aggregate_shard_counts, packed_schema
        )

    def get_prefix_bits(part: HostPartition) -> int:
        # Four possible prefixes per byte of the host keep prefix collisions rare.
        return (4 * part_bytes * part.pages["n_parts"][0].as_py()).bit_length()

    def count_slots(group: pa.Table, stats: pa.Table) -> pa.Table:
        counts = HostPartition(group, thresholds).count_slots(_unpack_counts(stats))
        labels = {
            name: pa.repeat(group[name][0], len(counts["slot"]))
            for name in ("host", "part")
        }
        return pa.table({**labels, **counts})

    def clean_partition(group: pa.Table, stats: pa.Table) -> pa.Table:
        return HostPartition(group, thresholds).clean(
            _unpack_counts(stats), _read_counts(stats, _SLOT_COLUMNS)
        )

    prefixes = count_by_host(lambda part: part.count_prefixes(get_prefix_bits(part)))
    frequent_passages = count_by_host(
        lambda part, stats: part.count_pages(stats, get_prefix_bits(part)), prefixes
    )
    witness_counts = count_by_host(
        HostPartition.count_witnesses, frequent_passages, min_count=1
    )
    slot_schema = StructType.fromDDL(
        ", ".join(f"{name} long" for name in ("host", "part", *_SLOT_COLUMNS))
    )
    slots = map_partitions(count_slots, slot_schema, witness_counts)
    slot_window = Window.partitionBy("host", "slot")
    slots = slots.withColumns(
        {name: F.sum(name).over(slot_window) for name in _SLOT_COLUMNS[1:]}
    )
    return map_partitions(
        clean_partition,
        schema,
        witness_counts.unionByName(slots, allowMissingColumns=True),
    )


def _aggregate_shard_counts(rows: pa.Table) -> pa.Table:
    """Sum a shard's counts by passage, and route totals of at least ``floor`` to the contributing partitions."""
    counts = _unpack_counts(rows)
    labels = {name: rows[name][0].as_py() for name in ("host", "floor", "shard")}
    inverse = np.unique(counts["passage"], return_inverse=True)[1]
    totals = np.bincount(inverse, counts["n_pages"]).astype(np.int64)[inverse]
    is_frequent = totals >= labels["floor"]
    source_parts = np.repeat(rows["part"].to_numpy(), rows["size"].to_numpy())
    frequent_counts = {
        "passage": counts["passage"][is_frequent],
        "n_pages": totals[is_frequent],
    }
    return _pack(frequent_counts, "part", source_parts[is_frequent], **labels)


def _pack(
    counts: Counts, key: str, destinations: np.ndarray, **labels: int
) -> pa.Table:
    """Pack ``counts`` into one row per run of equal ``destinations``, which are stored in the column ``key``.

    Sorted hashes lie close together, so they compress well after delta encoding and byte transposition.
    """
    (run_starts, sizes), packed = find_runs(destinations), []
    for run in map(slice, run_starts, run_starts + sizes):
        entries = np.column_stack(
            [np.diff(counts["passage"][run], prepend=0), counts["n_pages"][run]]
        )
        compressor = zlib.compressobj(strategy=zlib.Z_RLE)
        packed.append(
            compressor.compress(entries.view(np.uint8).T.tobytes()) + compressor.flush()
        )
    columns = {name: np.full(len(run_starts), value) for name, value in labels.items()}
    return pa.table(
        {
            **columns,
            key: destinations[run_starts],
            "size": sizes,
            "counts": pa.array(packed, pa.binary()),
        }
    )


def _unpack_counts(rows: pa.Table) -> Counts:
    passages = [np.zeros(0, np.int64)]
    n_pages = [np.zeros(0, np.int64)]
    for packed in rows["counts"].drop_null().to_pylist():
        entries = (
            np.frombuffer(zlib.decompress(packed), np.uint8)
            .reshape(16, -1)
            .T.copy()
            .view(np.int64)
        )
        passages.append(np.cumsum(entries[:, 0]))
        n_pages.append(entries[:, 1])
    return {"passage": np.concatenate(passages), "n_pages": np.concatenate(n_pages)}


def _read_counts(stats: pa.Table, columns: tuple[str, ...]) -> Counts:
    rows = stats.select(columns).drop_null().sort_by(columns[0])
    return {name: rows[name].to_numpy() for name in columns}
