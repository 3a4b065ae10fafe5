"""Tests for the general-purpose column, row and join operators."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinefold.operators import (
    columns,
    joins,
    pivot,
    profile,
    reconcile,
    rows,
    statistics,
)
from cinefold.queries import metadata, profiles
from cinefold.sources.deliveries import split_by_range
from cinefold.sources.inputs import read_input
from tests.comparison import assert_rows
from tests.odd_catalog import write_tables


def test_prunes_columns_at_exactly_90_percent_null(spark):
    df = spark.range(10).selectExpr(
        "if(id < 1, id, NULL) AS one",
        "if(id < 2, id, NULL) AS `t.wo`",
        "if(id < 1, 1D, double('NaN')) AS nans",
        "parse_json('null') AS json_nulls",
        "string(NULL) AS needed",
    )
    assert columns.prune_sparse_columns(df, protect=["needed"]).columns == [
        "t.wo",
        "needed",
    ]


def test_prune_export_columns_preserves_all_rows(spark, sample_dir):
    export_df = read_input(spark, sample_dir, "film_metadata")
    pruned_df = metadata.prune_export_columns(spark, sample_dir)
    is_sparse = export_df.toPandas().isna().mean() >= 0.5
    assert is_sparse.any()
    assert_rows(pruned_df, export_df.drop(*is_sparse.index[is_sparse]).collect())


def test_unknown_column_raises_key_error(spark):
    df = spark.range(1).selectExpr("id AS budget")
    for transform in (columns.drop_columns, columns.select_columns):
        with pytest.raises(KeyError, match="Budget"):
            transform(df, ["Budget"])


def test_renames_support_swapped_and_dotted_column_names(spark):
    df = spark.createDataFrame(
        [(1, 2, None, None)], "a int, b int, `0.5` int, other int"
    )
    df = columns.rename_columns(df, {"a": "b", "b": "a"})
    df = columns.fill_nulls(columns.prefix_columns(df, "r_", ["a", "b"]), 0, ["r_0.5"])
    assert df.first().asDict() == {"b": 1, "a": 2, "r_0.5": 0, "r_other": None}


def test_join_is_null_safe_by_default(spark):
    left = spark.createDataFrame([(None, "l0"), (1, "l1")], "id int, title string")
    right = spark.createDataFrame(
        [(None, "r0"), (1, "r1"), (1, "r2")], "id int, title string"
    )
    joined = joins.join_with_suffixes(left, right, "id", ("_l", "_r"))
    assert joined.columns == ["id", "title_l", "title_r"]
    assert_rows(joined, [(None, "l0", "r0"), (1, "l1", "r1"), (1, "l1", "r2")])
    assert (
        joins.join_with_suffixes(
            left, right, "id", ("_l", "_r"), null_safe=False
        ).count()
        == 2
    )


def test_pivot_column_names_use_decimal_notation(spark):
    data = [
        (1, -0.0, 1),
        (1, 0.0, 1),
        (1, 1e-7, None),
        (2, 1e21, 1),
        (2, None, 1),
        (None, 9.0, 1),
    ]
    df = spark.createDataFrame(data, "film int, value double, user int")
    pivoted_df = pivot.pivot_counts(df, "film", "value", "user")
    assert pivoted_df.columns == ["film", "0.0", "0.0000001", "1" + "0" * 21 + ".0"]
    assert_rows(pivoted_df, [(1, 2, 0, None), (2, None, None, 1)])


def test_pivot_raises_when_max_values_exceeded(spark, configure):
    configure({"spark.sql.pivotMaxValues": "3"})
    with pytest.raises(ValueError, match="more than 3"):
        pivot.pivot_counts(
            spark.range(4).selectExpr("1 AS a", "id", "1 AS b"), "a", "id", "b"
        )


def test_histogram_of_constant_column_has_unit_range(spark):
    bins = statistics.histogram(spark.range(3).selectExpr("4 AS x"), "x", bins=2)
    assert_rows(bins, [(0, 3.5, 4.0, 0), (1, 4.0, 4.5, 3)])


def test_constant_columns_counts_null_as_distinct_value(spark):
    df = spark.range(2).selectExpr(
        "string(NULL) AS nulls",
        "if(id = 0, 1, NULL) AS mixed",
        "if(id = 0, map('a', 1, 'b', 2), map('b', 2, 'a', 1)) AS maps",
        "if(id = 0, array(1, 2), array(2, 1)) AS lists",
        "parse_json('[1]') AS variants",
    )
    constant_cols = {
        row.column_name
        for row in profile.constant_columns(df).collect()
        if row.is_constant
    }
    assert constant_cols == {"nulls", "maps", "variants"}


def test_diff_detects_null_and_empty_changes_but_ignores_float_rounding(spark):
    schema = "id int, amount double, names array<string>"
    old_df = spark.createDataFrame(
        [(1, 8.2e6, []), (2, 1.0, None), (3, None, None)], schema
    )
    new_df = spark.createDataFrame(
        [(1, 8.2 * 1e6, []), (2, None, []), (4, None, None)], schema
    )
    expected = [
        (2, "changed", ["amount", "names"]),
        (3, "removed", []),
        (4, "added", []),
    ]
    assert_rows(
        reconcile.diff_tables(old_df, new_df, "id").drop("old", "new"), expected
    )


def test_preview_row_numbers_ignore_sort_key_gaps(spark):
    df = spark.range(10).selectExpr("id * 7 AS pos").repartition(4)
    head = [("head", 0, 0), ("head", 1, 7)]
    tail = [("tail", 8, 56), ("tail", 9, 63)]
    assert_rows(
        rows.preview_rows(df, "pos", 9, 12, n=2), [*head, *tail, ("slice", 9, 63)]
    )


def test_sample_depends_on_seed_not_partitioning(spark):
    def sample_ids(n_partitions: int, seed: int) -> list[int]:
        df = spark.range(10_000, numPartitions=n_partitions)
        return [row.id for row in rows.sample_rows(df, 1000, ["id"], seed).collect()]

    assert sample_ids(1, seed=1) == sample_ids(7, seed=1) != sample_ids(7, seed=2)
    decile_counts = Counter(row_id // 1000 for row_id in set(sample_ids(7, seed=1)))
    assert decile_counts.total() == 1000
    assert all(70 < count < 130 for count in decile_counts.values())


def test_samples_without_replacement(spark, odd_dir, tmp_path):
    ratings = [{"user_id": 1}, {"user_id": 1}, {}]
    sample_df = profiles.sample_ratings(
        spark, write_tables(tmp_path, {"ratings": ratings})
    )
    assert_rows(sample_df.select("user_id"), [(1,), (1,), (None,)])
    samplers = {
        "ratings": profiles.sample_ratings,
        "film_metadata": profiles.sample_rows,
    }
    for table, sampler in samplers.items():
        sample_counts = Counter(map(repr, sampler(spark, odd_dir).collect()))
        assert sample_counts.total() == 5
        assert sample_counts <= Counter(
            map(repr, read_input(spark, odd_dir, table).collect())
        )


def test_batches_cover_every_row_once(spark):
    df = spark.createDataFrame(
        [(-(2**63),), (-1,), (0,), (5,), (2**63 - 1,)], "n bigint"
    )
    batches = [
        batch.agg(F.sort_array(F.collect_list("n")))
        for batch in split_by_range(df, "n", 3)
    ]
    assert [batch.first()[0] for batch in batches] == [
        [-(2**63)],
        [-1, 0, 5],
        [2**63 - 1],
    ]
