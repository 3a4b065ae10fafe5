"""Build a prefix trie of conversation turns and measure the savings from sharing prefixes.

Each turn is hashed to a 128-bit cell to avoid shuffling text, and each conversation becomes a path of
cells. Paths are range-partitioned and sorted. Each partition builds a forest using union-find
(``prefix_forest``) and forwards only the aggregated branches at its two boundaries. Branches from
adjacent partitions are merged the same way, ``fan_in`` at a time, until one forest remains. This avoids
skew even when most rows share the same first turn or the same entire conversation.

Conversations longer than ``path_turns`` turns are split into several paths. Each continuation path
belongs to a separate subtree, whose totals are propagated to the preceding path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinefold.functions.names import column
from cinefold.llm.prefix_forest import BRANCH_FIELDS, NODE_FIELDS, Branch, Forest, Node
from cinefold.llm.tables import add_lookup_column
from cinefold.llm.words import count_words
from cinefold.operators.ordering import running_total
from cinefold.operators.skew import salted_join
from cinefold.scratch import materialize, snapshot

_ROWS_PER_BATCH = 10_000
_ID_RUN_BITS = 16


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversation turns. ``nodes`` has one row per distinct prefix, with the root at ``depth`` 0.

    - ``node_id, parent_id``: 16-byte IDs derived only from the turns; the root has no parent.
    - ``n_convs, conv_id``: the number of conversations with this prefix, and their minimum ID.
      ``parent_conv_id`` is the parent's ``conv_id``, and ``n_ends`` counts conversations ending here.
    - ``n_words``: the word count of the last turn. ``n_children``: the number of child nodes.
    - ``n_leaves``: the number of leaves in the subtree; a leaf counts itself.
    - ``saved_tokens``: the number of words saved in the subtree by processing each node only once.

    ``ends`` maps each ``conv_id`` to the ``node_id`` where the conversation ends.
    """

    nodes: DataFrame
    ends: DataFrame
    _steps: DataFrame
    _turns: DataFrame

    def with_turns(self) -> DataFrame:
        """Return ``nodes`` with the ``role`` and ``text`` of their last turn (null only at the root).

        Together with ``ends``, this represents every conversation with shared prefixes deduplicated. Each
        node takes its turn from its minimum ``conv_id``, so texts are re-read and shuffled once. The join
        key includes ``conv_id`` as well as the content hash, so a common greeting does not cause skew.
        """
        join_key = F.struct("conv_id", "content")
        keyed_nodes = materialize(
            self.nodes.join(self._steps, ["conv_id", "depth"], "left")
        )
        turn_lookup = self._turns.distinct().select(join_key, F.struct("role", "text"))
        return add_lookup_column(keyed_nodes, join_key, turn_lookup, "said").select(
            *self.nodes.columns, "said.*"
        )

    def end_digests(self) -> DataFrame:
        """Return ``node_id, ends_sha256``, hashing the ascending, comma-joined IDs that end at each node.

        Chunks of IDs are serialised in parallel. SHA-256 is sequential, so each node's chunks are then
        streamed through a single hash, with at most one batch in memory.
        """

        def iter_digests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[tuple[bytes, str]]:
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for node_id, id_chunks in groupby(rows, itemgetter(0)):
                digest = hashlib.sha256(next(id_chunks)[1].encode())
                for _, ids in id_chunks:
                    digest.update(f",{ids}".encode())
                yield node_id, digest.hexdigest()

        def hash_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in batched(iter_digests(batches), _ROWS_PER_BATCH):
                yield pa.record_batch(
                    list(map(pa.array, zip(*rows))), ["node_id", "ends_sha256"]
                )

        ids_csv = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        )
        id_chunks = self.ends.groupBy(
            "node_id", F.shiftright("conv_id", _ID_RUN_BITS).alias("run")
        )
        partitioned = id_chunks.agg(ids_csv.alias("ids")).repartition("node_id")
        ordered = partitioned.sortWithinPartitions("node_id", "run").drop("run")
        return ordered.mapInArrow(hash_partition, "node_id binary, ends_sha256 string")


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    path_turns: int = 256,
    fan_in: int = 256,
    conv_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> PrefixTrie:
    """Build the prefix trie of ``turns``. IDs in ``conversations`` are included even if they have no turns.

    Turns are equal if their role and text match, treating null as empty. They are ordered by ``order_col``,
    nulls first, with ties broken by hash so the order is consistent across conversations. Duplicate rows
    count as separate turns, and rows with a null ID are dropped. Very long texts are only hashed and
    word-counted. Empty input produces no nodes, not even a root. Other columns are ignored.
    ``path_turns`` and ``fan_in`` bound per-task memory and do not affect the result.
    """
    if path_turns < 1 or fan_in < 2:
        raise ValueError(
            "A path needs at least one turn, and a merge at least two forests."
        )
    conv_id = column(conv_col).cast("long").alias("conv_id")
    role, text = (F.coalesce(column(name), F.lit("")) for name in (role_col, text_col))
    turn_hash = F.unhex(
        F.sha2(F.concat_ws(":", F.length(role), role, text), 256)
    ).substr(1, 16)
    hashed = turns.select(
        conv_id,
        column(order_col).alias("turn"),
        turn_hash.alias("content"),
        count_words(text).alias("n_words"),
    )
    if conversations is not None:
        hashed = hashed.unionByName(
            conversations.select(conv_id).distinct(), allowMissingColumns=True
        )
    numbered = _with_depth(hashed.where("conv_id IS NOT NULL"))
    paths = snapshot(_build_paths(numbered, path_turns), cut=F.count_if("is_sought"))
    branches = (
        materialize(_propagate_subtree_totals(paths.data, fan_in))
        if paths.figures["cut"]
        else paths.data
    )
    nodes = _build_nodes(branches, fan_in).where("parent_id IS NOT NULL OR depth = 0")
    turn_texts = turns.select(
        conv_id, turn_hash.alias("content"), role.alias("role"), text.alias("text")
    )
    return PrefixTrie(
        _fill_parent_conv_ids(nodes),
        paths.data.where("n_ends = 1").select("conv_id", "node_id"),
        numbered.where("content IS NOT NULL").select("conv_id", "depth", "content"),
        turn_texts.where("conv_id IS NOT NULL"),
    )


def _encode_cell(high: Column, low: Column) -> Column:
    """Encode two longs as one cell of 32 hex digits."""
    return F.concat(*(F.lpad(F.hex(half), 16, "0") for half in (high, low)))


def _with_depth(hashed: DataFrame) -> DataFrame:
    """Number each conversation's turns from 1. ID-only placeholder rows get depth 0."""
    # Materialize first, as range partitioning samples its input. ``origin`` lets duplicates span partitions.
    materialized = materialize(hashed.withColumn("origin", F.spark_partition_id()))
    is_turn = F.isnotnull("content").cast("int")
    return running_total(
        materialized, ["conv_id"], ["turn", "content", "origin"], is_turn, "depth"
    )


def _build_paths(numbered: DataFrame, path_turns: int) -> DataFrame:
    """Return one branch per conversation segment, with its start depth in ``top``."""
    is_turn = F.isnotnull("content")
    halves = {
        half: F.when(is_turn, F.xxhash64(F.lit(half), "depth", "content"))
        for half in ("high", "low")
    }
    start_depth = F.expr(
        f"greatest(depth - 1, 0) DIV {path_turns:d} * {path_turns:d}"
    ).alias("top")
    segments = (
        numbered.withColumns(halves)
        .groupBy("conv_id", start_depth)
        .agg(
            F.sort_array(
                F.collect_list(F.when(is_turn, F.struct("depth", *halves, "n_words")))
            ).alias("steps"),
            *(F.zeroifnull(F.bit_xor(half)).alias(half) for half in halves),
            F.max("depth").alias("depth"),
            (F.max("depth") < F.max("depth_all")).alias("goes_on"),
        )
    )
    running_xor = {
        half: F.bit_xor(half).over(Window.partitionBy("conv_id").orderBy("top"))
        for half in halves
    }
    start_id = _encode_cell(
        *(end.bitwiseXOR(F.col(half)) for half, end in running_xor.items())
    )
    cells = F.transform("steps", lambda step: _encode_cell(step["high"], step["low"]))
    return segments.select(
        *("conv_id", "top", "depth", F.col("steps.n_words").alias("words")),
        F.unhex(F.concat_ws("", start_id, cells)).alias("path"),
        F.unhex(_encode_cell(*running_xor.values())).alias("node_id"),
        *map(
            F.expr,
            (
                "1L AS n_convs",
                "bigint(NOT goes_on) AS n_ends",
                "bigint(goes_on) AS n_children",
            ),
        ),
        *map(
            F.expr,
            (
                "0L AS n_leaves",
                "0L AS saved_tokens",
                "goes_on AS is_sought",
                "true AS is_tip",
            ),
        ),
    )


def _propagate_subtree_totals(paths: DataFrame, fan_in: int) -> DataFrame:
    """Propagate the totals of continuation subtrees to the preceding paths of split conversations.

    Each subtree is attributed to its minimum ``conv_id``, so every ancestor counts it exactly once.
    """
    total_cols = ("n_children", "n_leaves", "saved_tokens")
    roots = _build_nodes(paths.where("top > 0"), fan_in).where("parent_id IS NULL")
    joined = paths.drop(*total_cols).join(
        roots.selectExpr("conv_id", "depth AS top", *total_cols),
        ["conv_id", "top"],
        "left",
    )
    window = Window.partitionBy("conv_id").orderBy(F.desc("top"))
    totals = {
        name: F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        for name in total_cols
    }
    totals["n_children"] = F.lag("n_children").over(window)
    return joined.withColumns(
        {name: F.zeroifnull(total) for name, total in totals.items()}
    )


def _build_nodes(paths: DataFrame, fan_in: int) -> DataFrame:
    """Build the nodes of all trees. ``parent_conv_id`` is null if the parent was finished in a later pass."""
    fields = {**BRANCH_FIELDS, **NODE_FIELDS, "block": "long"}
    schema = StructType.fromDDL(", ".join(map(" ".join, fields.items())))
    arrow_schema = to_arrow_schema(schema)

    def to_batch(items: Sequence[Branch | Node], block: int | None) -> pa.RecordBatch:
        columns = {
            name: [getattr(item, name, None) for item in items] for name in fields
        }
        return pa.record_batch(
            {**columns, "block": [block] * len(items)}, schema=arrow_schema
        )

    def to_branches(batch: pa.RecordBatch | pa.Table) -> list[Branch]:
        return list(map(Branch, *(batch[name].to_pylist() for name in BRANCH_FIELDS)))

    def build_partition_forest(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        open_branches, block = [], None
        for batch in batches:
            forest = Forest(open_branches + to_branches(batch), is_whole=False)
            open_branches = forest.open
            block = batch["block"][0].as_py()
            yield to_batch(forest.finished, None)
        yield to_batch(open_branches, block)

    def merge_adjacent_blocks(open_branches: pa.Table) -> pa.Table:
        forest = Forest(
            to_branches(open_branches), open_branches["is_whole"][0].as_py()
        )
        block = open_branches["block"][0].as_py()
        return pa.Table.from_batches(
            [to_batch(forest.finished, None), to_batch(forest.open, block)]
        )

    partitioned = paths.select(*BRANCH_FIELDS).repartitionByRange("path", "conv_id")
    blocks = partitioned.sortWithinPartitions("path", "conv_id").withColumn(
        "block", F.spark_partition_id()
    )
    level = snapshot(
        blocks.mapInArrow(build_partition_forest, schema), last=F.max("block")
    )
    all_levels = level.data
    while level.figures["last"] is not None:
        merge_input = level.data.where("block IS NOT NULL").withColumns(
            {
                "block": F.expr(f"block DIV {fan_in:d}"),
                "is_whole": F.lit(level.figures["last"] < fan_in),
            }
        )
        level = snapshot(
            merge_input.groupBy("block").applyInArrow(merge_adjacent_blocks, schema),
            last=F.max("block"),
        )
        all_levels = all_levels.union(level.data)
    return all_levels.where("block IS NULL").select(*NODE_FIELDS)


def _fill_parent_conv_ids(nodes: DataFrame) -> DataFrame:
    """Fill in missing ``parent_conv_id`` values. The join is salted because the parent is usually the root."""
    needs_lookup = F.expr("parent_conv_id IS NULL AND parent_id IS NOT NULL")
    parents = materialize(
        nodes.where("is_sought").selectExpr("node_id AS parent_id", "conv_id AS found")
    )
    resolved = salted_join(
        nodes.where(needs_lookup), parents, "parent_id", by="node_id"
    )
    resolved = resolved.withColumn("parent_conv_id", F.col("found")).drop("found")
    return nodes.where(~needs_lookup).unionByName(resolved).drop("is_sought")
