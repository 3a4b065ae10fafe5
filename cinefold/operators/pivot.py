"""Compute grouped counts in long or wide format."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.functions.names import typed_literal, quoted, value_label
from cinefold.operators.columns import missing_to_null

# One conditional sum per value needs a single shuffle. Spark's pivot needs two, but finds each
# row's output column by lookup, so it is faster when there are many values.
_MAX_CONDITIONAL_SUMS = 48


def group_count(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Count non-null ``count_col`` values per group as ``count``, excluding rows with a missing key."""
    quoted_keys = [quoted(key) for key in keys]
    count = F.count(missing_to_null(df.schema[count_col])).alias("count")
    return df.dropna(subset=quoted_keys).groupBy(*quoted_keys).agg(count)


def pivot_counts(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    count_col: str,
    values: Sequence[Any] | None = None,
) -> DataFrame:
    """Count as in ``group_count``, with one row per ``index_col`` and one column per ``pivot_col`` value.

    Cells with no matching rows are null. If ``values`` is omitted, an extra job collects the
    distinct values in ascending order; more than ``spark.sql.pivotMaxValues`` raises an error.
    """
    valid_df = df.dropna(subset=[quoted(index_col), quoted(pivot_col)])
    values = _distinct_values(valid_df, pivot_col) if values is None else values
    non_null_flag = F.isnotnull(missing_to_null(df.schema[count_col])).cast("int")
    groups = valid_df.groupBy(quoted(index_col))
    if 0 < len(values) <= _MAX_CONDITIONAL_SUMS:
        key = F.col(quoted(pivot_col))
        wide_df = groups.agg(
            *(F.sum(F.when(key == value, non_null_flag)) for value in values)
        )
    else:
        wide_df = groups.pivot(quoted(pivot_col), list(values)).agg(
            F.sum(non_null_flag)
        )
    return wide_df.toDF(index_col, *map(value_label, values))


def _distinct_values(df: DataFrame, pivot_col: str) -> list[Any]:
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = (
        df.select(quoted(pivot_col))
        .distinct()
        .orderBy(quoted(pivot_col))
        .take(max_values + 1)
    )
    if len(rows) > max_values:
        raise ValueError(
            f"{pivot_col} has more than {max_values} values: use group_count, not a pivot."
        )
    return [row[0] for row in rows]


def unpivot_cells(
    wide_df: DataFrame, index_col: str, label_col: str, value_col: str
) -> DataFrame:
    """Unpivot to one row per cell, including nulls. A table with only ``index_col`` yields no rows."""
    pivoted_cols = [name for name in wide_df.columns if name != index_col]
    counts = F.expr(
        f"CAST(array({', '.join(map(quoted, pivoted_cols))}) AS array<bigint>)"
    )
    cells = F.explode(
        F.map_from_arrays(typed_literal(pivoted_cols, "array<string>"), counts)
    )
    return wide_df.select(quoted(index_col), cells.alias(label_col, value_col))
