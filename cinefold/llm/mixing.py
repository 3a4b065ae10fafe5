"""Mix sources to target weights by pivotal dependent rounding.

A source sampled at 2.4 times its size contributes each document twice, and a third time with
probability 0.4. Independent Bernoulli sampling would miss the target by chance. Instead, documents
with fractional allocations are paired, and words are transferred between them at random until one is
fully rounded. This preserves both the total and each inclusion probability (Deville and Tillé,
Biometrika 1998). Each node of a reduction tree leaves at most one document fractional, and passes it
to its parent.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.names import column
from cinefold.llm.arrays import mix64
from cinefold.llm.tables import add_lookup_column
from cinefold.llm.words import count_words
from cinefold.operators.ordering import number_rows
from cinefold.operators.skew import salted_join
from cinefold.scratch import materialize, snapshot

# Fractional allocations are fixed-point integers, so transfers introduce no rounding error.
UNITS_PER_WORD = 1 << 20
# A document is oversized if this multiple of its size reaches the L2 norm of the smaller documents' sizes.
OVERSIZE_FACTOR = 4


def cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...], source_col: str = "source"
) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select(column(source_col).alias("source")).distinct()
    ranked_sources = number_rows(sources, [], [F.asc_nulls_last("source")])
    cycle_idx = ((F.col("place") - 1) % len(cycle)).cast("int")
    return ranked_sources.select(
        "source", F.get(F.lit(list(cycle)), cycle_idx).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 8_192,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Compute the number of copies of each document: ``id, source, size, source_size, target, copies``.

    Sizes are in words. A budget of ``budget_share`` of all words is split among the sources by ``weights``,
    a table of ``source, weight``. Each target is capped at ``max_copies`` times its source's size; the excess
    is redistributed. Each source misses its target by at most half of one document. The plan depends only on
    the rows and ``seed``, not on partitioning, and no task holds many more than ``fan_in`` rows.

    Null is treated as a regular source, and a source without a positive weight contributes nothing. A null
    or empty text has size 0 and gets only the integer part of its source's sampling rate. Rows with the same
    id and source, including nulls, are one document with their sizes summed. Empty input produces no rows.
    A very long text is reduced to its word count, so it costs one narrow row like any other.
    """
    if fan_in < 2:
        raise ValueError("A reduction tree needs a fan-in of at least 2.")
    word_counts = docs.groupBy(
        column(id_col).alias("id"), column(source_col).alias("source")
    ).agg(F.sum(count_words(column(text_col))).alias("size"))
    sizes = snapshot(
        word_counts.withColumn("source_key", _source_key("source")), words=F.sum("size")
    )
    budget = budget_share * (sizes.figures["words"] or 0)
    targets = _compute_source_targets(sizes.data, weights, budget, max_copies)

    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    doc_hash = F.xxhash64("id", "source_key", F.lit(seed))
    leaves = salted_join(sizes.data, targets, "source_key", by="id").select(
        *("id", "source", "size", "source_size", "target"),
        F.floor(rate).alias("copies"),
        F.rint((rate - F.floor(rate)) * F.col("size") * UNITS_PER_WORD)
        .cast("long")
        .alias("parts"),
        doc_hash.alias("ticket"),
        F.pmod(doc_hash, F.ceil(F.col("n_docs") / fan_in)).alias("node"),
    )
    rounded = _reduce_tree(leaves, math.ceil(sizes.rows / fan_in), fan_in)
    extra_copy = (2 * F.col("parts") > F.col("size") * UNITS_PER_WORD).cast("long")
    return rounded.withColumn("copies", F.col("copies") + extra_copy).drop(
        "parts", "ticket", "node"
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """Replicate each row according to ``plan``, adding or replacing ``copy_no`` with the 1-based copy number."""
    join_key = F.struct(column(id_col).alias("id"), column(source_col).alias("source"))
    joined = add_lookup_column(
        docs, join_key, plan.select(F.struct("id", "source"), "copies"), "copy_no"
    )
    return joined.filter("copy_no > 0").withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), "copy_no"))
    )


def _source_key(source_col: str) -> Column:
    """Build a non-null join key from the source column."""
    return F.coalesce(
        F.concat(F.lit("="), column(source_col).cast("string")), F.lit("")
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit of weight until uncapped sources use it up."""
    weight = F.greatest(F.col("weight").cast("decimal(28, 12)"), F.lit(0))
    source_weights = weights.groupBy(_source_key("source").alias("source_key")).agg(
        F.max(weight).alias("weight")
    )
    totals = sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    sources = materialize(totals.join(source_weights, "source_key", "left"))

    cap = F.col("source_size") * max_copies
    words_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = cap <= weight * words_per_weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, cap.cast("double"))
            )
        words_per_weight = (budget - capped_words) / float(uncapped_weight)
        prev_n_capped = n_capped


def _reduce_tree(leaves: DataFrame, width: int, fan_in: int) -> DataFrame:
    """Round level by level, until each source has at most one document with a fractional allocation."""
    is_fractional = (F.col("parts") > 0) & (
        F.col("parts") < F.col("size") * UNITS_PER_WORD
    )
    rounded_dfs, remaining = [], leaves
    for level in count():
        remaining = _round_nodes(remaining, level)
        if width <= 1:
            return reduce(DataFrame.union, rounded_dfs, remaining)
        remaining = materialize(remaining)
        width = math.ceil(width / fan_in)
        rounded_dfs.append(remaining.filter(~is_fractional))
        remaining = remaining.filter(is_fractional).withColumn(
            "node", F.expr(f"node DIV {fan_in}")
        )


def _round_nodes(df: DataFrame, level: int) -> DataFrame:
    def round_node(node: pa.Table) -> pa.Table:
        # Pair large documents first, so the one left fractional tends to be small.
        node = node.sort_by([("size", "descending"), ("ticket", "ascending")])
        oversize_draws, pivotal_draws = (
            mix64(node["ticket"].to_numpy(), 2 * level + i) / 2.0**64 for i in (1, 2)
        )
        capacities = node["size"].to_numpy() * UNITS_PER_WORD
        allocations = settle_outsized(
            node["parts"].to_numpy(), capacities, oversize_draws
        )
        allocations = pivotal_round(allocations, capacities, pivotal_draws)
        return node.set_column(
            node.schema.get_field_index("parts"), "parts", pa.array(allocations)
        )

    return df.groupBy("source", "node").applyInArrow(round_node, df.schema.toNullable())


def settle_outsized(
    amounts: np.ndarray, capacities: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Round each leading oversized document against all smaller ones at once. Inputs are sorted largest first.

    Pairwise transfers would barely change its allocation, leaving it fractional at the end.
    """
    allocations = amounts.copy()
    for i in range(len(allocations) - 1):
        rest = slice(i + 1, None)
        slack = np.minimum(allocations[rest], capacities[rest] - allocations[rest])
        if (
            OVERSIZE_FACTOR * capacities[i] < np.linalg.norm(capacities[rest])
            or not slack.any()
        ):
            break
        gain = min(capacities[i] - allocations[i], slack.sum())
        loss = min(allocations[i], slack.sum())
        transfer = gain if draws[i] * (gain + loss) < loss else -loss
        cumulative_transfer = (
            np.cumsum(slack).astype(object) * int(transfer) // int(slack.sum())
        )
        allocations[i] += transfer
        allocations[rest] -= np.diff(cumulative_transfer.astype(np.int64), prepend=0)
    return allocations


def pivotal_round(
    amounts: np.ndarray, capacities: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Round all but at most one amount to zero or its capacity, preserving the sum and each expected value."""
    allocations, limits, pivot = amounts.tolist(), capacities.tolist(), None
    for candidate in np.flatnonzero((amounts > 0) & (amounts < capacities)).tolist():
        if pivot is None:
            pivot = candidate
            continue
        gain = min(limits[pivot] - allocations[pivot], allocations[candidate])
        loss = min(allocations[pivot], limits[candidate] - allocations[candidate])
        transfer = gain if draws[candidate] * (gain + loss) < loss else -loss
        allocations[pivot] += transfer
        allocations[candidate] -= transfer
        pivot = next(
            (i for i in (pivot, candidate) if 0 < allocations[i] < limits[i]), None
        )
    return np.array(allocations, np.int64)
