"""Equi-joins for merging sources, with handling for null keys, skew and column name collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.functions.names import quoted
from cinefold.operators.columns import rename_columns, select_columns
from cinefold.operators.skew import Salting


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str],
    null_safe: bool = True,
    spread_by: str | None = None,
    salting: Salting | None = None,
) -> DataFrame:
    """Inner join on one column, appending ``suffixes`` to overlapping non-key column names.

    The join is null-safe by default. If ``left`` has few rows per key, set ``spread_by`` to a
    column of ``right`` to salt hot keys by, distributing their rows across tasks. Hot keys are
    detected in ``right`` unless ``salting`` is provided.
    """
    salting = salting or (Salting.measure(right, on) if spread_by else Salting(on))
    shared_cols = set(left.columns).intersection(right.columns) - {on}
    key_aliases = {key: f"_key{n}" for n, key in enumerate(salting.join_keys)}
    left = salting.replicate(left)
    right = salting.scatter(right, spread_by)
    left = rename_columns(left, {name: name + suffixes[0] for name in shared_cols})
    right = rename_columns(
        right, {name: name + suffixes[1] for name in shared_cols} | key_aliases
    )
    equality_op = "<=>" if null_safe else "="
    join_condition = " AND ".join(
        f"{quoted(key)} {equality_op} {alias}" for key, alias in key_aliases.items()
    )
    return left.join(right, F.expr(join_condition)).drop("_salt", *key_aliases.values())


def left_enrich(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    salting: Salting | None = None,
) -> DataFrame:
    """Left join to ``right``, which should have few rows per key. Unmatched rows get nulls.

    Hot keys are detected in ``left`` unless ``salting`` is provided.
    """
    salting = salting or Salting.measure(left, left_on)
    joined_df = salting.join(
        left, rename_columns(right, {right_on: left_on}), by=None, how="left"
    )
    return select_columns(
        joined_df,
        [*left.columns, *(name for name in right.columns if name != right_on)],
    )


def filter_by_membership(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], invert: bool = False
) -> DataFrame:
    """Apply a null-safe semi join to ``lookup_df`` on ``keys``, or an anti join if ``invert`` is set."""
    keys_df = lookup_df.selectExpr(
        *(f"{quoted(key)} AS _key{n}" for n, key in enumerate(keys))
    )
    join_condition = F.expr(
        " AND ".join(f"{quoted(key)} <=> _key{n}" for n, key in enumerate(keys))
    )
    return df.join(
        keys_df.distinct(), join_condition, "left_anti" if invert else "left_semi"
    )
