r"""Regular expression helpers for scraped text.

In all of this library's patterns, ``\s`` matches any Unicode whitespace, ``\d`` an ASCII digit and
a dot any character except a line feed. Start a pattern with ``(?i)`` to ignore case.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_ESCAPES = {r"\s": r"\p{IsWhite_Space}", r"\S": r"\P{IsWhite_Space}"}


def to_java_regex(pattern: str) -> str:
    """Build a Java regex with this module's conventions. Java's defaults miss non-breaking spaces."""
    return "(?d)" + re.sub(
        r"\\.", lambda escape: _ESCAPES.get(escape[0], escape[0]), pattern
    )


def any_of(patterns: Iterable[str]) -> str:
    """Combine ``patterns`` into an ordered alternation, with inline flags scoped to each pattern."""
    return "|".join(f"(?:{pattern})" for pattern in patterns)


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches anywhere in ``text``."""
    return F.rlike(text, F.lit(to_java_regex(pattern)))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches all of ``text``."""
    return matches(text, rf"\A(?:{pattern})\z")


def extract_first_match(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract the first match or one of its capture groups. Return null if missing or empty."""
    return F.nullif(F.regexp_extract(text, to_java_regex(pattern), group), F.lit(""))


def replace_all(text: Column, pattern: str, replacement: str) -> Column:
    """Replace every match with the literal string ``replacement``."""
    return F.regexp_replace(
        text, to_java_regex(pattern), re.sub(r"([\\$])", r"\\\1", replacement)
    )
