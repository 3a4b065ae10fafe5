"""Profile tables. Each profile takes a single pass, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructField, VariantType

from cinefold.functions.names import column, quoted
from cinefold.functions.patterns import matches
from cinefold.functions.text import text_shape
from cinefold.functions.variants import variant_to_string_array, variant_text_kind
from cinefold.operators.checks import Formats
from cinefold.operators.columns import missing_to_null
from cinefold.operators.rows import drop_null_rows


def _build_report(
    df: DataFrame, names: Sequence[str], rows: Sequence[Sequence[Column]]
) -> DataFrame:
    """Build a report from literals and aggregates of ``df``, with all rows even if ``df`` is empty."""
    cells = F.array(*(F.struct(*map(Column.alias, row, names)) for row in rows))
    return df.agg(cells.alias("rows")).select(F.inline("rows"))


def schema_profile(df: DataFrame) -> DataFrame:
    """Report each column's 1-based ordinal, type, and non-null and null counts. NaN counts as null."""
    n_rows = F.count("*")
    rows = []
    for ordinal, field in enumerate(df.schema, start=1):
        n_non_null = F.count(missing_to_null(field))
        metadata = map(F.lit, (field.name, ordinal, field.dataType.simpleString()))
        rows.append((*metadata, n_non_null, n_rows - n_non_null))
    return _build_report(
        df, ("column_name", "ordinal", "data_type", "n_filled", "n_nulls"), rows
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Count the nulls in each column."""
    return schema_profile(df).select("column_name", "n_nulls")


def dedup_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return row counts before and after deduplicating on ``keys``, treating null keys as equal."""
    key_counts = df.groupBy(*map(quoted, keys)).agg(F.count("*").alias("_copies"))
    return key_counts.selectExpr(
        "zeroifnull(sum(_copies)) AS rows_before", "count(1) AS rows_after"
    )


def pattern_coverage(df: DataFrame, formats: Formats) -> DataFrame:
    """Count non-null values and pattern matches per column and format. Formats may overlap."""
    rows = [
        (
            F.lit(col),
            F.lit(name),
            F.count(quoted(col)),
            F.count_if(matches(column(col), pattern)),
        )
        for col, patterns in formats.items()
        for name, pattern in patterns.items()
    ]
    return _build_report(df, ("field", "pattern_name", "n_values", "n_matches"), rows)


def value_counts(df: DataFrame, col: str, dropna: bool = True) -> DataFrame:
    """Return value frequencies as ``col, n_rows``. Use ``number_rows`` to rank the result."""
    input_df = drop_null_rows(df, col) if dropna else df
    return input_df.groupBy(quoted(col)).agg(F.count("*").alias("n_rows"))


def list_value_counts(df: DataFrame, col: str) -> DataFrame:
    """Return value frequencies for a variant column as ``kind, entries, n_rows``.

    Each list counts as one order-sensitive value. A string is distinct from a single-element
    list containing it.
    """
    value = column(col)
    groups = df.groupBy(
        variant_text_kind(value).alias("kind"),
        variant_to_string_array(value).alias("entries"),
    )
    return groups.agg(F.count("*").alias("n_rows"))


def shape_profile(
    df: DataFrame, keys: Sequence[str], col: str, order: str
) -> DataFrame:
    """Count ``col`` values by ``keys`` and ``text_shape``, with the first by ``order`` as ``example``."""
    groups = drop_null_rows(df, col).groupBy(
        *keys, text_shape(column(col)).alias("shape")
    )
    return groups.agg(
        F.count("*").alias("n_values"), F.min_by(quoted(col), order).alias("example")
    )


def _to_comparable(field: StructField) -> Column:
    if isinstance(field.dataType, MapType):
        return F.to_json(F.to_variant_object(column(field.name)))
    value = missing_to_null(field)
    return F.to_json(value) if isinstance(field.dataType, VariantType) else value


def constant_columns(df: DataFrame) -> DataFrame:
    """Report whether each column has exactly one distinct value, counting null as a value.

    Comparing min and max avoids shuffling distinct values. Values are wrapped in a struct so that
    null is ordered like any other value.
    """
    rows = []
    for field in df.schema:
        value = F.struct(_to_comparable(field))
        rows.append(
            (F.lit(field.name), F.equal_null(F.min(value) == F.max(value), F.lit(True)))
        )
    return _build_report(df, ("column_name", "is_constant"), rows)
