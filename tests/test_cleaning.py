"""Tests for parsing free text into dollars, dates and minutes, and for strict casts."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from cinefold.operators import casts, cleaning
from tests.comparison import assert_rows


def apply_cleaning_step(spark, values, step, **options) -> list:
    """Apply ``step`` to each JSON value and return the results in input order."""
    rows = [(n, json.dumps(value)) for n, value in enumerate(values)]
    df = spark.createDataFrame(rows, "n int, text string").selectExpr(
        "n", "parse_json(text) v"
    )
    return [row.out for row in step(df, "v", "out", **options).orderBy("n").collect()]


def test_normalize_money(spark):
    cases = [
        ("$12.5 million", 12_500_000),
        ("US$ 2 Billion", 2_000_000_000),
        ("$3 millon", 3_000_000),
        ("$4\u00a0million", 4_000_000),
        (["$7 million", "(US)"], 7_000_000),
        ("$1,234,567", 1_234_567),
        ("$10–12 million", 12_000_000),
        ("$10-$12 million", 12_000_000),
        ("$5 million (re-release)", 5_000_000),
        ("$5 million\n1990–1991", 5_000_000),
        ("$5 million (1990–1991)", None),
        ("$1.234", 1.234),
        ("$1.234.567", None),
        ("$1,234 million", None),
        ("$1,234,567 million", 1234),
        ("$500", None),
        ("£3 million", None),
        ("$٣ million", None),
        (5_000_000, None),
        (None, None),
    ]
    texts, expected = zip(*cases)
    assert apply_cleaning_step(spark, texts, cleaning.normalize_money) == list(expected)


def test_citation_removal_is_opt_in(spark):
    texts = ["$20[1] million"]
    assert apply_cleaning_step(spark, texts, cleaning.normalize_money) == [None]
    assert apply_cleaning_step(
        spark, texts, cleaning.normalize_money, citations=True
    ) == [20_000_000]


def test_normalize_dates(spark):
    july_11 = date(1990, 7, 11)
    cases = [
        ("July 11, 1990", july_11, july_11),
        ("1990/07/11", july_11, july_11),
        (["July\u00a011,\u00a01990", "(", "1991-01-12", ")"], july_11, july_11),
        ("July 1990", date(1990, 7, 1), date(1990, 7, 1)),
        ("july 11, 1990", date(1990, 1, 1), date(1990, 1, 1)),
        ("July 4, 1996", date(1996, 1, 1), date(1996, 7, 4)),
        ("1996-07-04", date(1996, 1, 1), date(1996, 7, 4)),
        ("11 July 1990", date(1990, 7, 1), july_11),
        ("February 31, 1990", None, None),
        ("0000", None, None),
        ("TBA", None, None),
        (1990, None, None),
    ]
    texts, expected_default, expected_all_days = map(list, zip(*cases))
    assert (
        apply_cleaning_step(spark, texts, cleaning.normalize_dates) == expected_default
    )
    assert (
        apply_cleaning_step(spark, texts, cleaning.normalize_dates, all_days=True)
        == expected_all_days
    )


def test_normalize_duration(spark):
    cases = [
        ("102 min", 102, 102),
        (["95 minutes", "110 minutes"], 95, 95),
        ("90–95 minutes", 95, 95),
        ("1 hour 30 minutes", None, 90),
        ("1h 30m", None, 90),
        ("2 hours", None, 120),
        ("102 Minutes", None, None),
        (None, None, None),
    ]
    texts, expected_default, expected_with_hours = map(list, zip(*cases))
    assert (
        apply_cleaning_step(spark, texts, cleaning.normalize_duration)
        == expected_default
    )
    assert (
        apply_cleaning_step(spark, texts, cleaning.normalize_duration, hours=True)
        == expected_with_hours
    )


def test_finds_amount_at_end_of_long_text(spark):
    assert apply_cleaning_step(
        spark, ["note " * 20_000 + "$2 million"], cleaning.normalize_money
    ) == [2e6]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lenient_casts_accept_only_plain_numbers(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    rows = [
        (" -12 ", "2e-3"),
        (str(2**63), "NaN"),
        ("1.0", "1e999"),
        ("", "5d"),
        (None, "1,000"),
    ]
    df = spark.createDataFrame(rows, "whole string, decimal string")
    typed_df = casts.cast_numeric(
        df, {"whole": "bigint", "decimal": "double"}, errors="null"
    )
    assert_rows(typed_df, [(-12, 0.002)] + [(None, None)] * 4)


def test_strict_cast_errors_include_invalid_value(spark):
    df = spark.createDataFrame(
        [("abc", None, "1999-02-30")], "a string, b string, day string"
    )
    with pytest.raises(SparkRuntimeException, match="a holds no bigint: abc"):
        casts.cast_numeric(df, {"a": "bigint"}).collect()
    with pytest.raises(SparkRuntimeException, match="b holds no bigint"):
        casts.cast_numeric(df, {"b": "bigint"}, required=["b"]).collect()
    with pytest.raises(SparkRuntimeException, match="1999-02-30"):
        casts.cast_dates(df, "day").collect()
    assert casts.cast_numeric(df, {"b": "bigint"}).first().b is None


def test_epoch_to_timestamp_ignores_session_time_zone(spark):
    # The second value falls in the session time zone's daylight saving gap.
    df = spark.createDataFrame(
        [(-1,), (1_710_037_800,), (1_710_037_800_000,)], "at bigint"
    )
    expected = [
        (datetime(1969, 12, 31, 23, 59, 59),),
        (datetime(2024, 3, 10, 2, 30),),
        (None,),
    ]
    assert_rows(casts.epoch_to_timestamp(df, "at"), expected)
