"""Data quality checks that return the failing rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cinefold.functions.names import column
from cinefold.functions.patterns import any_of, matches
from cinefold.functions.variants import variant_to_array, variant_kind
from cinefold.operators.columns import missing_to_null, stack

# Known formats of string columns: column name -> format name -> regex pattern.
Formats = Mapping[str, Mapping[str, str]]


def find_non_strings(df: DataFrame, col: str) -> DataFrame:
    """Return rows whose variant ``col`` is neither a string nor null, adding ``kind`` and ``n_elements``."""
    value = column(col)
    type_info = {
        "kind": variant_kind(value),
        "n_elements": F.array_size(variant_to_array(value)),
    }
    return df.withColumns(type_info).filter("kind NOT IN ('string', 'null')")


def find_unmatched(df: DataFrame, formats: Formats) -> DataFrame:
    """Return one row per non-null value that matches none of its column's formats.

    Adds the column name as ``field`` and the value as ``tested_text``.
    """
    checks = {
        col: {
            "tested_text": column(col),
            "_known": matches(column(col), any_of(patterns.values())),
        }
        for col, patterns in formats.items()
    }
    return stack(df, df.columns, "field", checks).filter("NOT _known").drop("_known")


def find_out_of_domain(df: DataFrame, col: str, allowed: Sequence[object]) -> DataFrame:
    """Return rows where ``col`` is null or not in ``allowed``."""
    return df.filter(~column(col).isin(*allowed).eqNullSafe(True))


def find_missing(df: DataFrame, cols: Sequence[str], blank: bool = True) -> DataFrame:
    """Return one row per missing value in ``cols``, identifying the column in ``column_name``.

    If ``blank`` is true, empty strings also count as missing; whitespace-only strings do not.
    """
    checks = {}
    for col in cols:
        value = missing_to_null(df.schema[col])
        if blank and isinstance(df.schema[col].dataType, StringType):
            value = F.nullif(value, F.lit(""))
        checks[col] = {"_missing": F.isnull(value)}
    return (
        stack(df, df.columns, "column_name", checks).filter("_missing").drop("_missing")
    )
