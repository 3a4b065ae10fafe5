"""Parse free-text columns into IDs, dollar amounts, dates and durations in minutes.

The ``normalize_*`` steps accept a string column, or a variant column of strings and lists.
Unparseable values become null; rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from cinefold.functions import dates, durations, money
from cinefold.functions.names import column
from cinefold.functions.patterns import extract_first_match
from cinefold.functions.variants import variant_to_text


def _as_text(df: DataFrame, col: str, sep: str = " ") -> Column:
    is_variant = isinstance(df.schema[col].dataType, VariantType)
    return variant_to_text(column(col), sep) if is_variant else column(col)


def flatten_text(df: DataFrame, cols: Sequence[str], sep: str = " ") -> DataFrame:
    """Convert variant columns to strings, joining lists with ``sep``. Other non-strings become null."""
    return df.withColumns({col: _as_text(df, col, sep) for col in cols})


def extract_id(df: DataFrame, col: str, pattern: str, out: str) -> DataFrame:
    """Add ``out`` with the first match of ``pattern`` in ``col``, or null if there is no match."""
    return df.withColumn(out, extract_first_match(column(col), pattern))


def collapse_money_ranges(df: DataFrame, col: str) -> DataFrame:
    """Replace each dollar range in ``col`` with its upper bound."""
    return df.withColumn(col, money.collapse_range_to_upper_bound(column(col)))


def strip_citations(df: DataFrame, col: str) -> DataFrame:
    """Remove citation markers from ``col``."""
    return df.withColumn(col, money.remove_citations(column(col)))


def extract_money(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out`` with the raw text of the first dollar amount in ``col``."""
    return df.withColumn(out, money.extract_money_token(column(col)))


def clean_money_text(
    df: DataFrame, col: str, out: str, citations: bool = False
) -> DataFrame:
    """Clean ``col`` into ``out`` for amount extraction: collapse ranges, then optionally strip citations."""
    cleaned_df = collapse_money_ranges(df.withColumn(out, _as_text(df, col)), out)
    return strip_citations(cleaned_df, out) if citations else cleaned_df


def normalize_money(
    df: DataFrame, col: str, out: str, citations: bool = False
) -> DataFrame:
    """Parse the dollar amount in ``col`` into ``out``, keeping the matched text as ``<out>_token``."""
    token_col = f"{out}_token"
    extracted_df = extract_money(
        clean_money_text(df, col, token_col, citations), token_col, token_col
    )
    return extracted_df.withColumn(out, money.parse_money_token(column(token_col)))


def extract_date_text(
    df: DataFrame, col: str, out: str, all_days: bool = False
) -> DataFrame:
    """Add ``out`` with the raw text of the first date in ``col``."""
    return df.withColumn(out, dates.extract_date_token(_as_text(df, col), all_days))


def normalize_dates(
    df: DataFrame, col: str, out: str, all_days: bool = False
) -> DataFrame:
    """Parse the date in ``col`` into ``out``, keeping the matched text as ``<out>_token``.

    The default rules parse ``July 4, 1996`` as just 1996 and ``11 July 1990`` as July 1990.
    Set ``all_days`` to parse both as full dates.
    """
    token_col = f"{out}_token"
    extracted_df = extract_date_text(df, col, token_col, all_days)
    return extracted_df.withColumn(out, dates.parse_date_token(column(token_col)))


def extract_duration_parts(df: DataFrame, col: str) -> DataFrame:
    """Add ``hour_part``, ``minute_part`` and ``plain_minutes`` from the duration in ``col``."""
    parts = durations.duration_parts(F.col("_text"))
    return (
        df.withColumn("_text", _as_text(df, col))
        .withColumns(parts._asdict())
        .drop("_text")
    )


def normalize_duration(
    df: DataFrame, col: str, out: str, hours: bool = False
) -> DataFrame:
    """Parse the duration in ``col`` into ``out``, in minutes.

    The default rules accept only plain minutes, so ``1h 30m`` becomes null. Set ``hours`` to
    parse it as 90.
    """
    parts = durations.duration_parts(column(out))
    minutes = parts.total_minutes() if hours else parts.plain_minutes
    return df.withColumn(out, _as_text(df, col)).withColumn(out, minutes)
