"""Ordered operations split across blocks match a single pass over each sorted group."""

from __future__ import annotations

from itertools import groupby
from random import Random

import numpy as np
import pytest

from cinefold.operators import ordering, statistics
from tests.comparison import assert_rows


def test_row_numbers_continue_across_blocks(spark):
    groups = {"hot": range(0, 600, 3), None: range(40), "single": [5]}
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(
        Random(0).sample(rows, len(rows)), "key string, value int"
    )
    expected = [
        (key, v, n)
        for key, values in groups.items()
        for n, v in enumerate(values, start=1)
    ]
    assert_rows(ordering.number_rows(df, ["key"], ["value"]), expected)


@pytest.mark.parametrize("size", [2, 1001])
def test_describe_numeric_matches_numpy(spark, size):
    values = 1e9 + np.random.default_rng(size).lognormal(size=size).round(1)
    rows = [(value,) for value in [*values.tolist(), None, float("nan"), float("-inf")]]
    summary = statistics.describe_numeric(
        spark.createDataFrame(rows, "x double"), "x"
    ).first()
    assert summary.std == pytest.approx(values.std(ddof=1))
    assert summary[:2] == pytest.approx((size, values.mean()), rel=1e-14)
    assert summary[3:] == pytest.approx(
        np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), rel=1e-15
    )


def test_validity_periods_continue_across_blocks(spark):
    rng = Random(0)
    runs = [
        (rng.choice(["a", "b", None]), rng.choice([1, 1, 2, 90])) for _ in range(16)
    ]
    histories = {
        1: [state for state, length in runs for _ in range(length)],
        2: ["a"] * 100,
    }
    rows, expected = [], []
    for key, states in histories.items():
        versions = [(key, time or None, state) for time, state in enumerate(states)]
        starts = [
            next(run) for _, run in groupby(versions, key=lambda version: version[2])
        ]
        ends = [start[1] for start in starts[1:]] + [None]
        expected += [
            (key, time, end, state) for (_, time, state), end in zip(starts, ends)
        ]
        rows += versions
    df = spark.createDataFrame(rows, "key int, time int, state string")
    assert_rows(ordering.build_validity_periods(df, "key", "time", ["state"]), expected)


def test_late_event_merges_two_sessions(spark):
    def sessionize(intervals):
        df = spark.createDataFrame(
            intervals, "user int, first_s bigint, last_s bigint, n bigint"
        )
        return ordering.merge_sessions(df, "user", 1800, ["n"])

    initial_df = sessionize([(1, ts, ts, 1) for ts in (0, 1800, 1800, 5400, 7201)])
    assert_rows(initial_df, [(1, 0, 1800, 3), (1, 5400, 5400, 1), (1, 7201, 7201, 1)])
    merged_df = sessionize([*map(tuple, initial_df.collect()), (1, 3600, 3600, 1)])
    assert_rows(merged_df, [(1, 0, 5400, 5), (1, 7201, 7201, 1)])
    overlapping_df = sessionize(
        [(1, 0, 9000, 6), (1, 2000, 2000, 1), (1, 10_000, 10_000, 1)]
    )
    assert_rows(overlapping_df, [(1, 0, 10_000, 8)])
