"""Strict numeric parsing. Spark's built-in casts also accept ``1d``, ``NaN`` and whitespace padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinefold.functions.patterns import is_full_match

NUMBER_PATTERNS = {
    "bigint": r"-?\d+",
    "double": r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?",
}


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def parse_number(text: Column, data_type: str) -> Column:
    """Strictly parse ``text`` as a ``bigint`` or a finite ``double``. Return null if invalid."""
    number = text.try_cast(data_type)
    is_valid = is_full_match(text, NUMBER_PATTERNS[data_type])
    return F.when(
        is_valid & is_finite(number) if data_type == "double" else is_valid, number
    )
