"""Cast string columns consistently, regardless of the session's ANSI setting."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.dates import parse_iso_date
from cinefold.functions.names import column
from cinefold.functions.numbers import parse_number
from cinefold.functions.times import epoch_timestamp


@lru_cache
def converted(col: str, data_type: str) -> Column:
    """Trim ``col`` and parse it as ``bigint``, ``double`` or ``date``. Invalid values become null."""
    text = F.trim(column(col))
    return (
        parse_iso_date(text) if data_type == "date" else parse_number(text, data_type)
    )


def is_cast_failure(col: str, data_type: str, required: bool = False) -> Column:
    """Return whether ``col`` fails to parse as ``data_type``. Null fails only if ``required``."""
    failed = F.isnull(converted(col, data_type))
    return failed if required else F.isnotnull(column(col)) & failed


def _cast(col: str, data_type: str, errors: str, required: bool = False) -> Column:
    if errors == "null":
        return converted(col, data_type)
    if errors != "raise":
        raise ValueError(f"errors must be 'raise' or 'null', not {errors!r}.")
    message = F.concat_ws(
        ": ", F.lit(f"Column {col} holds no {data_type}"), column(col)
    )
    raise_on_failure = F.when(
        is_cast_failure(col, data_type, required), F.raise_error(message)
    )
    return F.coalesce(converted(col, data_type), raise_on_failure)


def cast_numeric(
    df: DataFrame,
    types: Mapping[str, str],
    errors: str = "raise",
    required: Collection[str] = (),
) -> DataFrame:
    """Cast columns to ``bigint`` or ``double``.

    An invalid value, or a null in a ``required`` column, fails the query. With ``errors='null'``
    it produces null instead.
    """
    return df.withColumns(
        {
            col: _cast(col, data_type, errors, col in required)
            for col, data_type in types.items()
        }
    )


def cast_dates(df: DataFrame, col: str, errors: str = "raise") -> DataFrame:
    """Cast ``yyyy-MM-dd`` strings to dates, preserving nulls. See ``cast_numeric`` for ``errors``."""
    return df.withColumn(col, _cast(col, "date", errors))


def flag_to_boolean(df: DataFrame, col: str, true_value: str = "True") -> DataFrame:
    """Convert ``col`` to true where it equals ``true_value`` and false otherwise, including nulls."""
    return df.withColumn(col, column(col).eqNullSafe(true_value))


def epoch_to_timestamp(
    df: DataFrame, col: str, output_col: str | None = None
) -> DataFrame:
    """Convert ``col`` from Unix seconds to a timezone-naive UTC timestamp, renamed to ``output_col`` if given."""
    return df.withColumn(col, epoch_timestamp(column(col))).withColumnRenamed(
        col, output_col or col
    )
