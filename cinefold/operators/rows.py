"""Row selection: filtering, deduplication, top-k per group, slicing and sampling."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinefold.functions.names import column, typed_literal, quoted
from cinefold.operators.columns import missing_to_null

Order = Sequence[str | Column]


def drop_null_rows(df: DataFrame, col: str) -> DataFrame:
    """Drop rows with a missing value in ``col``."""
    return df.filter(missing_to_null(df.schema[col]).isNotNull())


def keep_where_equal(
    df: DataFrame, col: str, value: Any, drop: bool = True
) -> DataFrame:
    """Keep the rows where ``col`` equals ``value``, and by default drop the now constant column."""
    filtered = df.filter(column(col) == value)
    return filtered.drop(col) if drop else filtered


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, out: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered from 1. Null keys form their own group.

    For ``k`` up to 1,000, Spark applies the limit to each input partition before the shuffle, so
    even a heavily skewed group shuffles at most ``k`` rows per partition.
    """
    window = Window.partitionBy(*map(quoted, keys)).orderBy(*order_by)
    return df.withColumn(out, F.row_number().over(window)).filter(
        f"{quoted(out)} <= {k}"
    )


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row. ``dropDuplicates`` would keep an arbitrary one."""
    return top_per_group(df, keys, order_by, 1, out="_copy").drop("_copy")


def head_rows(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``."""
    return df.orderBy(column(order_by)).limit(n)


def tail_rows(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the last ``n`` rows by ``order_by``, in ascending order."""
    return df.orderBy(column(order_by).desc()).limit(n).orderBy(column(order_by))


def slice_rows(df: DataFrame, order_by: str, start: int, stop: int) -> DataFrame:
    """Return the rows at zero-based positions ``start`` (inclusive) to ``stop`` (exclusive).

    Takes the first ``stop`` rows per core, so use ``number_rows`` for large offsets.
    """
    if not 0 <= start <= stop:
        raise ValueError(f"Cannot slice from {start} to {stop}.")
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return head_rows(df.coalesce(parallelism), order_by, stop).offset(start)


def preview_rows(
    df: DataFrame, order_by: str, start: int, stop: int, n: int = 5
) -> DataFrame:
    """Return a table's ``head``, ``tail`` and ``slice`` rows, labeled with ``section`` and ``place``.

    ``order_by`` must be a unique integer column. Rows are located using only that column, and just
    the matching rows are read in full.
    """
    keys = df.select(column(order_by))
    sections = {
        "head": (0, head_rows(keys, order_by, n)),
        "tail": (max(keys.count() - n, 0), tail_rows(keys, order_by, n)),
        "slice": (start, slice_rows(keys, order_by, start, stop)),
    }
    labels = [
        {"section": section, "place": section_start + offset, "_key": key}
        for section, (section_start, section_keys) in sections.items()
        for offset, (key,) in enumerate(section_keys.collect())
    ]
    label_array = typed_literal(
        labels, "array<struct<section:string, place:bigint, _key:bigint>>"
    )
    matching_labels = F.inline(
        F.filter(label_array, lambda label: label["_key"] == column(order_by))
    )
    selected = df.filter(column(order_by).isin([label["_key"] for label in labels]))
    return selected.select(matching_labels, "*").drop("_key")


def sample_rows(df: DataFrame, n: int, key: Order, seed: int = 0) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, or all rows if there are fewer.

    ``key`` must uniquely identify each row. The sample depends only on ``key`` and ``seed``, so it
    is deterministic across repartitioning and task retries.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), *key), *key).limit(n)
