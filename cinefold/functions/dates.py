"""Extract and parse dates from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinefold.functions.names import typed_literal
from cinefold.functions.patterns import (
    any_of,
    extract_first_match,
    matches,
    is_full_match,
    replace_all,
)

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
MONTH = f"(?:{'|'.join(MONTHS)})"

# Default date formats, most specific first. They only match days 10 to 39.
DATE_FORMATS = {
    "date_full": MONTH + r"\s[123]\d,\s\d{4}",
    "date_numeric": r"\d{4}.[01]\d.[123]\d",
    "date_month": MONTH + r"\s\d{4}",
    "date_year": r"\d{4}",
}

# The corrected formats also match days 1 to 9 and day-first dates.
ALL_DAY_FORMATS = {
    **DATE_FORMATS,
    "date_full": MONTH + r"\s\d{1,2},\s\d{4}",
    "date_numeric": r"\d{4}.[01]\d.[0-3]\d",
    "date_day_first": r"\d{1,2}\s" + MONTH + r"\s\d{4}",
}


def extract_date_token(text: Column, all_days: bool = False) -> Column:
    """Extract the first date substring, or null if there is none."""
    return extract_first_match(
        text, any_of((ALL_DAY_FORMATS if all_days else DATE_FORMATS).values())
    )


def parse_date_token(token: Column) -> Column:
    """Parse ``extract_date_token`` output. Month and day default to 1; invalid dates become null."""
    month = F.array_position(
        typed_literal(MONTHS, "array<string>"), extract_first_match(token, MONTH)
    ).cast("string")
    day = extract_first_match(token, r"(?<!\d)\d{1,2}(?!\d)")
    default = F.lit("1")
    textual = F.concat_ws(
        "-",
        F.substring(token, -4, 4),
        F.coalesce(month, default),
        F.coalesce(day, default),
    )
    numeric = F.regexp_replace(token, "(?s)(....).(..).(..)", "$1-$2-$3")
    date_str = F.when(matches(token, r"\A\d{4}."), numeric).when(
        F.isnotnull(token), textual
    )
    # Reject year 0, which Spark's calendar accepts.
    return replace_all(date_str, r"\A0000.*", "").try_cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date in the years 1 to 9999. Return null if invalid."""
    return F.when(
        is_full_match(text, r"(?!0000)\d{4}-\d\d-\d\d"), text.try_cast("date")
    )
