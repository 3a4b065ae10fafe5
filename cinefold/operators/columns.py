"""Select, rename and fill columns. Unlike Spark's methods, these reject unknown column names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, VariantType

from cinefold.functions.names import column, quoted
from cinefold.functions.variants import json_null_to_sql_null

MAX_NULL_SHARE = 0.9


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``KeyError`` if any of the columns is missing from ``df`` (case-sensitive)."""
    missing_cols = set(names).difference(df.columns)
    if missing_cols:
        raise KeyError(f"No such columns: {sorted(missing_cols)}")


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select ``cols`` in the given order."""
    require_columns(df, cols)
    return df.selectExpr(*map(quoted, cols))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the given columns."""
    require_columns(df, cols)
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Apply all renames at once, so that two columns may swap names."""
    require_columns(df, mapping)
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def prefix_columns(
    df: DataFrame, prefix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Prepend ``prefix`` to every column name that is not in ``exclude``."""
    require_columns(df, exclude)
    return df.toDF(*(name if name in exclude else prefix + name for name in df.columns))


def missing_to_null(field: StructField) -> Column:
    """Return the field's column with NaN and JSON null converted to SQL null."""
    value = column(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return F.nanvl(value, F.lit(None))
    return (
        json_null_to_sql_null(value)
        if isinstance(field.dataType, VariantType)
        else value
    )


def fill_nulls(df: DataFrame, value: Any, cols: Sequence[str]) -> DataFrame:
    """Replace missing values in ``cols`` with ``value``."""
    require_columns(df, cols)
    fill_value = F.lit(value)
    return df.withColumns(
        {
            name: F.coalesce(missing_to_null(df.schema[name]), fill_value)
            for name in cols
        }
    )


def min_non_null_count(n_rows: int, max_null_share: float = MAX_NULL_SHARE) -> int:
    """Return the minimum non-null count that keeps a column's null fraction below ``max_null_share``."""
    return int(n_rows * (1 - Fraction(str(max_null_share)))) + 1


def prune_sparse_columns(
    df: DataFrame, max_null_share: float = MAX_NULL_SHARE, protect: Sequence[str] = ()
) -> DataFrame:
    """Drop columns whose null fraction is at least ``max_null_share``, except those in ``protect``.

    The output schema depends on the data, so this eagerly runs one aggregation.
    """
    require_columns(df, protect)
    n_rows, *non_null_counts = df.agg(
        F.count("*"), *(F.count(missing_to_null(f)) for f in df.schema)
    ).first()
    min_count = min_non_null_count(n_rows, max_null_share)
    retained_cols = [
        name
        for name, n in zip(df.columns, non_null_counts)
        if n >= min_count or name in protect
    ]
    return select_columns(df, retained_cols)


def evaluate_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    Predicate pushdown inlines a projected expression into every filter that references it. The
    optimizer cannot push those filters through a generator, so ``explode`` acts as a barrier.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def stack(
    df: DataFrame,
    id_cols: Sequence[str],
    label_col: str,
    rows: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Unpivot each row into one row per entry of ``rows``, which maps a label to named expressions."""
    structs = [
        F.struct(
            F.lit(key).alias(label_col),
            *(value.alias(name) for name, value in values.items()),
        )
        for key, values in rows.items()
    ]
    return df.select(*map(quoted, id_cols), F.inline(F.array(*structs)))
