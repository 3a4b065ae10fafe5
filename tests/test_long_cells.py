"""Tests that money and duration parsing matches the reference regexes and runs in linear time."""

from __future__ import annotations

import re
import time
from random import Random

from cinefold.operators import cleaning
from tests.comparison import assert_rows

REFERENCE_RANGE_PATTERN = r"\$.*[-—–](?![a-z])"
REFERENCE_MONEY_PATTERN = (
    r"(?i)\$\s*\d+\.?\d*\s*[mb]illi?on|\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"
)
REFERENCE_DURATION_PATTERN = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"


def test_parsing_matches_reference_patterns_on_random_text(spark):
    rng = Random(0)
    tokens = [
        *"$$-–.,\n\r \xa0hmx7",
        "12",
        "345",
        ",000",
        " million",
        "billon",
        " hours",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(20_000)]

    def build_expected_row(text: str) -> tuple:
        amount = re.search(REFERENCE_MONEY_PATTERN, text)
        duration = re.search(REFERENCE_DURATION_PATTERN, text)
        parts = [
            float(part) if part else None
            for part in (duration.groups() if duration else [None] * 3)
        ]
        return (
            text,
            re.sub(REFERENCE_RANGE_PATTERN, "$", text),
            amount and amount[0],
            *parts,
        )

    actual_df = (
        spark.createDataFrame(zip(texts, texts), "text string, collapsed string")
        .transform(cleaning.collapse_money_ranges, "collapsed")
        .transform(cleaning.extract_money, "text", "amount")
        .transform(cleaning.extract_duration_parts, "text")
    )
    assert_rows(actual_df, map(build_expected_row, texts))


def test_megabyte_strings_are_fully_parsed_within_time_limit(spark):
    size = 1 << 20
    prefixes = [
        "1" * size,
        "$" * size,
        "$" + "1" * size,
        "$" + " " * size,
        "1" + " " * size,
        "[" + "1" * size,
    ]
    prefixes += ["$-a" * (size // 3), "$1." + "1" * 2 + " " * size, "$\n" * (size // 2)]
    df = spark.createDataFrame(
        [(f"{prefix} x 90 min, $3 million",) for prefix in prefixes], "text string"
    )
    parsed_df = cleaning.normalize_duration(
        cleaning.normalize_money(df, "text", "dollars", True), "text", "minutes"
    )
    start_time = time.monotonic()
    assert_rows(parsed_df.select("dollars", "minutes"), [(3e6, 90.0)] * len(prefixes))
    # Quadratic matching would take hours.
    assert time.monotonic() - start_time < 60
