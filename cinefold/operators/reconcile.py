"""Reconcile two sources or two versions of the same data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from cinefold.functions.names import column, quoted
from cinefold.operators.columns import stack


def find_mismatches(df: DataFrame, left: str, right: str) -> DataFrame:
    """Return rows where the two columns differ or either is null."""
    return df.filter(F.coalesce(column(left) != column(right), F.lit(True)))


def find_conflicts(df: DataFrame, condition: Column) -> DataFrame:
    """Return rows where ``condition`` is true."""
    return df.filter(condition)


def drop_conflicts(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows matched by ``find_conflicts``. Rows where ``condition`` is null are kept."""
    return df.filter(~condition.eqNullSafe(True))


def fill_from_fallback(
    df: DataFrame, primary: str, fallback: str, sentinel: float = 0
) -> DataFrame:
    """Replace ``sentinel`` in ``primary`` with ``fallback``, even if null, then drop ``fallback``.

    Unlike ``coalesce``, this leaves nulls in ``primary`` unchanged.
    """
    value = column(primary)
    filled = F.when(value == sentinel, column(fallback)).otherwise(value)
    return df.withColumn(primary, filled).drop(fallback)


class Comparison(NamedTuple):
    """Two columns to plot against each other. The ``x_below`` filter applies before nulls are filled."""

    x: Column
    y: Column
    fill: float | None = None
    x_below: float | None = None


def comparison_pairs(
    df: DataFrame, id_cols: Sequence[str], comparisons: Mapping[str, Comparison]
) -> DataFrame:
    """Compute points for multiple scatter plots in one pass, as ``id_cols, comparison, x, y``."""
    points = {
        name: {
            "x": F.coalesce(x.cast("double"), F.lit(fill)),
            "y": F.coalesce(y.cast("double"), F.lit(fill)),
            "shown": F.lit(True) if x_below is None else x < x_below,
        }
        for name, (x, y, fill, x_below) in comparisons.items()
    }
    return stack(df, id_cols, "comparison", points).filter("shown").drop("shown")


def summarize_agreement(
    df: DataFrame, pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return agreement metrics for each named (primary, fallback) column pair, treating 0 as unknown.

    ``n_both`` counts rows where both values are known. Over those rows, ``n_close`` counts matches
    within 5% after rounding to integers, and ``correlation`` is the Pearson correlation. Among rows
    where the primary is 0, ``n_filled`` have a non-null fallback and ``n_unfilled`` have a null one.
    """

    def build_metrics(name: str, primary: Column, fallback: Column) -> Column:
        both_known = (primary != 0) & (fallback != 0)
        x = F.when(both_known, primary)
        y = F.when(both_known, fallback)
        is_close = 20 * F.abs(F.round(x) - F.round(y)) <= F.abs(F.round(x))
        has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        return F.struct(
            F.lit(name).alias("field"),
            F.count(x).alias("n_both"),
            F.count_if(is_close).alias("n_close"),
            F.when(has_variance, pearson).alias("correlation"),
            F.count_if((primary == 0) & F.isnotnull(fallback)).alias("n_filled"),
            F.count_if((primary == 0) & F.isnull(fallback)).alias("n_unfilled"),
        )

    rows = [
        build_metrics(name, *(column(col).cast("double") for col in pair))
        for name, pair in pairs.items()
    ]
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def differing_columns(
    fields: Sequence[StructField], tolerance: float = 1e-12
) -> Column:
    """Return the sorted names of the ``fields`` that differ between the ``old`` and ``new`` structs.

    Comparisons are null-safe, and floating-point values are compared with relative ``tolerance``.
    """

    def name_if_different(field: StructField) -> Column:
        old_value, new_value = (
            f"{side}.{quoted(field.name)}" for side in ("old", "new")
        )
        is_equal = f"{old_value} <=> {new_value}"
        if isinstance(field.dataType, (DoubleType, FloatType)):
            max_diff = f"{tolerance:e} * least(abs({old_value}), abs({new_value}))"
            is_equal += f" OR (abs({old_value} - {new_value}) <= {max_diff}) <=> true"
        return F.when(F.expr(f"NOT ({is_equal})"), field.name)

    return F.sort_array(F.array_compact(F.array(*map(name_if_different, fields))))


def diff_tables(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key`` that was added, removed or changed between two versions of a table.

    The output has ``key, change_type, changed_columns`` and both rows as the structs ``old`` and
    ``new``. ``key`` must be unique and non-null.
    """
    joined_df = old.select(key, F.struct("*").alias("old")).join(
        new.select(key, F.struct("*").alias("new")), key, "full"
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    changed_cols = F.when(
        change_type == "changed", differing_columns(new.schema.fields)
    ).otherwise(F.array())
    diff_df = joined_df.select(
        key,
        change_type.alias("change_type"),
        changed_cols.alias("changed_columns"),
        "old",
        "new",
    )
    return diff_df.filter("change_type != 'changed' OR size(changed_columns) > 0")
