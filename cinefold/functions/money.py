"""Extract and parse dollar amounts from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinefold.functions.patterns import (
    any_of,
    extract_first_match,
    to_java_regex,
    matches,
    replace_all,
)

# Patterns for the two supported amount formats, a range's lower bound, and a citation marker. The
# possessive ``++`` prevents excessive backtracking on long digit runs without changing what matches.
MONEY_WORD = r"(?i)\$\s*\d++\.?\d*\s*[mb]illi?on"
MONEY_GROUPED = r"(?i)\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"
MONEY_RANGE = r"\$.*[-—–](?![a-z])"
CITATION = r"\[\d+\]\s*"

MONEY_FORMATS = {"money_word": MONEY_WORD, "money_grouped": MONEY_GROUPED}


def collapse_range_to_upper_bound(text: Column) -> Column:
    """Reduce ``$10–12 million`` to ``$12 million``. The last dash of a line ends the range.

    If a line's first dollar sign starts no range, no later one does. So each line is tried once.
    """
    return F.regexp_replace(
        text, to_java_regex(rf"(?m)^([^$\n]*+){MONEY_RANGE}"), r"$1\$"
    )


def remove_citations(text: Column) -> Column:
    """Remove citation markers such as ``[3]``."""
    return replace_all(text, CITATION, "")


def extract_money_token(text: Column) -> Column:
    """Extract the first dollar amount substring, or null if there is none."""
    return extract_first_match(text, any_of(MONEY_FORMATS.values()))


def parse_money_token(token: Column) -> Column:
    """Parse ``extract_money_token`` output. A dot is a decimal point, so multiple dots yield null."""
    number = replace_all(token, r"[^\d.]", "").try_cast("double")
    multiplier = (
        F.when(matches(token, "[mM]"), 1e6)
        .when(matches(token, "[bB]"), 1e9)
        .otherwise(1.0)
    )
    return number * multiplier
