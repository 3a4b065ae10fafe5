"""Exact Jaccard similarity join on word shingles, and near-duplicate clustering built on it.

1. Deduplicate identical shingle sets and reduce each set to the passages it shares with other sets.
2. Apply prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): with passages sorted by ascending
   frequency, two similar sets must share a passage in their prefixes. Each set is added to the candidate
   group of each prefix passage's anchor. Boilerplate is frequent, so it generates no candidates.
3. Pack or split candidate groups into tiles of bounded size and self-join each with a signature tree.

Text is tokenised on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width
yields one shingle. A null text or a text with no words yields the empty set, which matches nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinefold.functions.names import column
from cinefold.llm.arrays import concat_ranges, segment_offsets
from cinefold.llm.shingles import fingerprint_shingle_set, find_shared_passages
from cinefold.llm.signature_tree import label_connected_components, find_similar_pairs
from cinefold.llm.tables import add_lookup_column, row_key, unique_column_name
from cinefold.operators.graph import connected_components
from cinefold.operators.skew import Salting, salted_join
from cinefold.scratch import materialize, snapshot

# Target number of shingles per block, with each set counting as at least MIN_SET_LOAD. A tile
# contains one or two blocks, which limits its bitmaps to about 64 MB.
BLOCK_LOAD = 1 << 18
MIN_SET_LOAD = 1 << 9
MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class JaccardJoin:
    """The shingle sets of a corpus, indexed for a similarity self-join.

    ``members`` has ``key, set_id, size`` for every input row; ``key.id`` is the document id.
    """

    members: DataFrame
    min_percent: int
    _neighbours: DataFrame
    _total_load: int

    @classmethod
    def prepare(
        cls,
        docs: DataFrame,
        *,
        width: int = 5,
        min_percent: int = 80,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> JaccardJoin:
        """Shingle the documents and build the prefix index.

        Two sets match if ``100 * intersection >= min_percent * union``. Only the id and text columns are
        used. Empty input yields no sets. A very long text needs about 20 times its size in task memory.
        """
        if not 0 < min_percent <= 100 or width < 1:
            raise ValueError(
                "The similarity must be from 1 to 100 percent and the width at least 1."
            )
        key = row_key(id_col, text_col)
        text = column(text_col)
        fingerprints = docs.select(
            key.alias("key"), fingerprint_shingle_set(text, width).alias("set")
        )
        members = snapshot(fingerprints.select("key", "set.*"), postings=F.sum("size"))
        passages = find_shared_passages(
            docs.select(text.alias("text")),
            width,
            members.rows,
            members.figures["postings"] or 0,
        )
        sizes = members.data.select("set_id", "size").distinct()
        prefix_index = snapshot(
            _build_prefix_index(passages, sizes, min_percent), load=F.sum("load")
        )
        return cls(
            members.data,
            min_percent,
            prefix_index.data,
            prefix_index.figures["load"] or 0,
        )

    def links(self) -> DataFrame:
        """Return each matching pair of distinct sets once, as ``a, b, similarity`` with set ids ``a < b``."""
        min_percent = self.min_percent

        def find_tile_pairs(tile: pa.Table) -> pa.Table:
            ids, sizes, a, b, overlap = _join_tile(tile, min_percent)
            pair_ids = {
                "a": np.minimum(ids[a], ids[b]),
                "b": np.maximum(ids[a], ids[b]),
            }
            return pa.table(
                {**pair_ids, "similarity": overlap / (sizes[a] + sizes[b] - overlap)}
            )

        anchor_salting = Salting.measure(self._neighbours, "anchor")
        tiles = self._tiles(
            self._neighbours.withColumn("settled", F.lit(False)), anchor_salting
        )
        return _apply_per_tile(
            tiles, find_tile_pairs, "a long, b long, similarity double"
        ).distinct()

    def groups(self) -> DataFrame:
        """Cluster near duplicates, returning ``key, id, n_shingles, component_id, is_first`` per input row.

        ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
        ``is_first`` flags the row with that id and its exact duplicates. The lowest text hash breaks ties.
        """
        sort_key = F.struct(F.isnull("key.id").alias("no_id"), "key")
        sets = (
            self.members.filter("size > 0")
            .groupBy("set_id")
            .agg(F.min(sort_key).alias("first"))
        )
        components = self._components().toDF("set_id", "component")
        labelled = sets.join(components, "set_id", "left")
        labelled = materialize(
            labelled.withColumn("component", F.coalesce("component", "set_id"))
        )
        canonical_keys = labelled.groupBy("component").agg(
            F.min("first").alias("first")
        )
        canonical_by_set = salted_join(
            labelled.drop("first"), canonical_keys, "component", by="set_id"
        )
        canonical_key = F.coalesce("first.key", "key")
        return salted_join(
            self.members, canonical_by_set, "set_id", by="key", how="left"
        ).select(
            *("key", "key.id", F.col("size").alias("n_shingles")),
            canonical_key["id"].alias("component_id"),
            (canonical_key == F.col("key")).alias("is_first"),
        )

    def _components(self) -> DataFrame:
        """Find connected components without listing every edge or comparing all pairs in large clusters.

        A candidate group spanning many blocks is mostly one cluster of near duplicates. A first pass over
        random overlapping tiles connects that cluster, so its members need not be compared with each
        other again.
        """
        prefix_index = self._neighbours
        anchor_salting = Salting.measure(self._neighbours, "anchor")
        block_counts = prefix_index.groupBy("anchor").agg(
            F.ceil(F.sum("load") / BLOCK_LOAD).alias("n_blocks")
        )
        hot_anchors = snapshot(block_counts.filter("n_blocks > 4"))
        if not hot_anchors.rows:
            tiles = self._tiles(
                prefix_index.withColumn("settled", F.lit(False)), anchor_salting
            )
            return connected_components(self._spanning_links(tiles))

        hot_postings = anchor_salting.join(prefix_index, hot_anchors.data, "set_id")
        random_tiles = hot_postings.selectExpr(
            "*", "explode(array(0L, 1L)) AS low"
        ).selectExpr("*", "pmod(xxhash64(set_id, anchor, low), n_blocks) AS high")
        seed_components = connected_components(self._spanning_links(random_tiles)).toDF(
            "set_id", "component"
        )
        labelled = hot_postings.select("anchor", "set_id").join(
            seed_components, "set_id"
        )
        set_counts = labelled.groupBy("anchor", "component").count()
        largest = set_counts.groupBy("anchor").agg(
            F.expr("max(struct(count, component)).component AS largest")
        )
        settled_flags = anchor_salting.join(labelled, largest, "set_id").selectExpr(
            "anchor", "set_id", "component = largest AS settled"
        )
        flagged = prefix_index.join(settled_flags, ["anchor", "set_id"], "left").fillna(
            {"settled": False}
        )
        tiles = self._tiles(materialize(flagged), anchor_salting)
        return connected_components(self._spanning_links(tiles).union(seed_components))

    def _tiles(self, prefix_index: DataFrame, anchor_salting: Salting) -> DataFrame:
        """Assign tiles so that any two sets with the same anchor share one, unless both are ``settled``."""
        block_counts = prefix_index.groupBy("anchor").agg(
            F.count("*").alias("n_sets"),
            F.expr(f"ceil(sum(if(settled, 0, load)) / {BLOCK_LOAD}) AS n_open"),
            F.expr(f"ceil(sum(if(settled, load, 0)) / {BLOCK_LOAD}) AS n_settled"),
        )
        n_shared_tiles = max(1, math.ceil(self._total_load / BLOCK_LOAD))
        return (
            anchor_salting.join(
                prefix_index, block_counts.filter("n_sets > 1 AND n_open > 0"), "set_id"
            )
            .selectExpr(
                "*",
                "xxhash64(set_id, anchor) AS ticket",
                "n_open + n_settled = 1 AS is_small",
                "explode(sequence(0L, if(settled, n_open, n_open + n_settled) - 1)) AS other",
            )
            .withColumn(
                "own",
                F.expr(
                    "if(settled, n_open + pmod(ticket, n_settled), pmod(ticket, n_open))"
                ),
            )
            # A two-block tile also covers the pairs within each block. Small candidate groups share tiles.
            .filter("is_small OR own != other")
            .selectExpr(
                f"if(is_small, pmod(xxhash64(anchor), {n_shared_tiles}), anchor) AS anchor",
                *("least(own, other) AS low", "greatest(own, other) AS high"),
                *("set_id", "size", "passages", "weights"),
            )
        )

    def _spanning_links(self, tiles: DataFrame) -> DataFrame:
        """Reduce each tile's matches to at most one edge per set, preserving its connected components."""
        min_percent = self.min_percent

        def find_spanning_edges(tile: pa.Table) -> pa.Table:
            ids, _, a, b, _ = _join_tile(tile, min_percent)
            ids, inverse = np.unique(ids, return_inverse=True)
            roots = ids[label_connected_components(inverse[a], inverse[b], len(ids))]
            return pa.table({"a": ids[ids != roots], "b": roots[ids != roots]})

        return _apply_per_tile(tiles, find_spanning_edges, "a long, b long")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    min_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each cluster of near duplicates.

    Null ids sort last. Among rows with the same id and text, an arbitrary one is kept. A null text or
    a text with no words forms its own cluster.
    """
    join = JaccardJoin.prepare(
        docs, width=width, min_percent=min_percent, id_col=id_col, text_col=text_col
    )
    key_counts = join.groups().groupBy("key", "is_first").count()
    duplicates = snapshot(
        key_counts.filter("NOT is_first OR count > 1"), repeated=F.count_if("is_first")
    )
    key = row_key(id_col, text_col)
    key_col = unique_column_name(docs, "key")
    is_first_col = unique_column_name(docs, "is_first")
    flags = duplicates.data.select("key", "is_first").toDF(key_col, is_first_col)
    if duplicates.rows <= MAX_BROADCAST_KEYS:
        flagged = docs.withColumn(key_col, key).join(
            F.broadcast(flags), key_col, "left"
        )
    else:
        flagged = add_lookup_column(docs, key, flags, is_first_col).withColumn(
            key_col, key
        )
    deduplicated = flagged.filter(F.isnull(is_first_col))
    if duplicates.figures["repeated"]:
        deduplicated = deduplicated.union(
            flagged.filter(F.col(is_first_col)).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col, is_first_col)


def _build_prefix_index(
    passages: DataFrame, sizes: DataFrame, min_percent: int
) -> DataFrame:
    """Return ``anchor, set_id, size, load, passages, weights``, one row per set and prefix anchor.

    A passage is in the prefix if its weight plus that of all more frequent passages meets the minimum
    overlap.
    """
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("n_sets"), "passage")
    cumulative = passages.withColumn("reach", F.sum("weight").over(frequency_window))
    sorted_passages = F.sort_array(
        F.collect_list(F.struct("reach", "passage", "anchor", "weight")), asc=False
    )
    sets = (
        cumulative.groupBy("set_id")
        .agg(sorted_passages.alias("shared"))
        .join(sizes, "set_id")
    )
    prefix = F.filter(
        "shared", lambda passage: 100 * passage["reach"] >= min_percent * F.col("size")
    )
    return sets.select(
        F.explode(F.array_distinct(prefix["anchor"])).alias("anchor"),
        *("set_id", "size"),
        F.least(F.greatest("size", F.lit(MIN_SET_LOAD)), F.lit(BLOCK_LOAD // 4)).alias(
            "load"
        ),
        *(
            F.col("shared.passage").alias("passages"),
            F.col("shared.weight").alias("weights"),
        ),
    )


def _apply_per_tile(
    tiles: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    sets = tiles.select(
        "anchor", "low", "high", "set_id", "size", "passages", "weights"
    )
    return sets.groupBy("anchor", "low", "high").applyInArrow(func, schema)


def _join_tile(tile: pa.Table, min_percent: int) -> tuple[np.ndarray, ...]:
    """Return the ids and sizes of a tile's distinct sets, and the indices and overlap of matching pairs."""
    tile = tile.take(np.unique(tile["set_id"].to_numpy(), return_index=True)[1])
    n_passages = pc.list_value_length(tile["passages"]).to_numpy()
    passages, weights = (
        pc.list_flatten(tile[name]).to_numpy() for name in ("passages", "weights")
    )
    _, unique_idx, inverse = np.unique(passages, return_index=True, return_inverse=True)
    bit_offsets = segment_offsets(weights[unique_idx])[inverse]
    bitmap_words = weights[unique_idx].sum() // 64 + 1

    bitmaps = np.zeros((len(tile), bitmap_words), np.uint64)
    top_passages = np.zeros(len(tile), np.int64)
    for row, (start, n) in enumerate(zip(segment_offsets(n_passages), n_passages)):
        span = slice(start, start + n)
        bits = np.zeros(64 * bitmap_words, bool)
        bits[concat_ranges(bit_offsets[span], weights[span])] = True
        bitmaps[row], top_passages[row] = (
            np.packbits(bits).view(np.uint64),
            passages[span][weights[span].argmax()],
        )

    ids = tile["set_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    order = np.lexsort((sizes, top_passages))
    return (
        ids[order],
        sizes[order],
        *find_similar_pairs(bitmaps[order], sizes[order], min_percent),
    )
