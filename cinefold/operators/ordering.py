"""Ordered window operations on groups that may be too large for a single task.

Rows are range-partitioned into blocks of similar size. Window functions run within each block,
then a second, small window combines one or two summary rows per block across each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinefold.operators.rows import Order
from cinefold.scratch import snapshot


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Order
) -> tuple[DataFrame, bool]:
    """Range-partition by ``keys`` and ``order``, adding the partition ID as ``_block``.

    Also returns whether there are multiple blocks. The result is materialized because range
    boundaries are sampled and must be computed only once.
    """
    partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
        "_block", F.spark_partition_id()
    )
    blocks = snapshot(partitioned_df, several=F.expr("min(_block) < max(_block)"))
    return blocks.data, bool(blocks.figures["several"])


def running_total(
    df: DataFrame, keys: Sequence[str], order: Order, weight: Column, out: str
) -> DataFrame:
    """Add the cumulative sum of ``weight`` per group as ``out`` and the group total as ``<out>_all``.

    ``order`` must be unique within each group.
    """
    blocks, has_multiple_blocks = _range_partition(df, keys, order)
    block_window = Window.partitionBy(*keys, "_block")
    running_sum = F.sum(weight).over(
        block_window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    )
    if not has_multiple_blocks:
        sums = {out: running_sum, f"{out}_all": F.sum(weight).over(block_window)}
        return blocks.withColumns(sums).drop("_block")

    block_key = F.struct(*keys, "_block")
    group_window = Window.partitionBy(*keys)
    offsets = (
        blocks.groupBy(*keys, "_block")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            block_key.alias("_id"),
            (
                F.sum("_weight").over(group_window.orderBy("_block")) - F.col("_weight")
            ).alias("_before"),
            F.sum("_weight").over(group_window).alias(f"{out}_all"),
        )
    )
    return (
        blocks.withColumns({"_id": block_key, out: running_sum})
        .join(offsets, "_id")
        .withColumn(out, F.col(out) + F.col("_before"))
        .drop("_id", "_block", "_before")
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Order, out: str = "place"
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number`` but without limiting a group to one task."""
    return running_total(df, keys, order, F.lit(1), out).drop(f"{out}_all")


def build_validity_periods(
    df: DataFrame, key: str, time_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Convert versions to SCD Type 2 periods with ``key, valid_from, valid_to`` and ``state_cols``.

    Consecutive versions with the same state are merged into one period. ``time_col`` must be
    unique per key, and nulls sort first. The latest period has a null ``valid_to``.
    """
    versions = df.select(
        key, F.col(time_col).alias("valid_from"), F.struct(*state_cols).alias("_state")
    )
    blocks, has_multiple_blocks = _range_partition(versions, [key], ["valid_from"])
    block_window = Window.partitionBy(key, "_block").orderBy("valid_from")
    periods = (
        blocks.withColumn("_before", F.lag("_state").over(block_window))
        .filter("NOT _state <=> _before")
        .withColumn("valid_to", F.lead("valid_from").over(block_window))
    )
    if has_multiple_blocks:
        is_boundary = F.expr("_before IS NULL OR valid_to IS NULL")
        periods = periods.filter(~is_boundary).unionByName(
            _merge_boundary_periods(periods.filter(is_boundary), key)
        )
    return periods.select(key, "valid_from", "valid_to", "_state.*")


def _merge_boundary_periods(boundary_periods: DataFrame, key: str) -> DataFrame:
    """Merge and close each block's first and last periods, which may extend into adjacent blocks."""
    asc_window = Window.partitionBy(key).orderBy("valid_from")
    desc_window = Window.partitionBy(key).orderBy(F.desc("valid_from"))
    is_continuation = F.isnull("_before") & F.equal_null(
        "_state", F.lag("_state").over(asc_window)
    )
    change_time = F.expr("if(_continues, valid_to, valid_from)")
    next_change_time = F.min(change_time).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        boundary_periods.withColumn("_continues", is_continuation)
        .withColumn("valid_to", F.coalesce("valid_to", next_change_time))
        .filter("NOT _continues")
        .drop("_continues")
    )


def merge_sessions(
    spans: DataFrame, key: str, gap: int, sums: Sequence[str]
) -> DataFrame:
    """Sessionize by merging each key's spans (``first_s`` to ``last_s``) at most ``gap`` seconds apart.

    The ``sums`` columns are summed per session. A single event is also a span, so existing sessions
    can be merged with later events. Spans that start in the same ``gap``-second bucket always share
    a session and are pre-aggregated, so the window sees at most one row per bucket even for hot keys.
    """
    session_aggs = [
        F.min("first_s").alias("first_s"),
        F.max("last_s").alias("last_s"),
        *(F.sum(name).alias(name) for name in sums),
    ]
    key_window = Window.partitionBy(key).orderBy("first_s")
    prev_max_end = F.max("last_s").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(key, F.floor(F.col("first_s") / gap).alias("_slot"))
        .agg(*session_aggs)
        .withColumn("_opens", F.col("first_s") - prev_max_end > gap)
        .withColumn("_session", F.count_if("_opens").over(key_window))
        .groupBy(key, "_session")
        .agg(*session_aggs)
        .drop("_session")
    )
