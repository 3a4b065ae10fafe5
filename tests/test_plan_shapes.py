"""Tests for physical plan properties that only matter at scale."""

from __future__ import annotations

import re
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cinefold.operators import skew
from cinefold.plans.reports import rater_profiles
from cinefold.queries.registry import all_queries

QUERIES = all_queries()


@pytest.mark.parametrize(
    "name", ["quality_report", "clean_wiki", "prune_sparse_columns"]
)
def test_job_parses_each_page_once(spark, odd_dir, name):
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        result_df = QUERIES[name](spark, odd_dir)
    output_dfs = [result_df, *(call.args[0]._df for call in write_spy.call_args_list)]
    assert (
        sum(
            any("wiki_records" in path for path in df.inputFiles()) for df in output_dfs
        )
        == 1
    )


def test_rater_profiles_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    metadata = spark.range(5).selectExpr(
        "id AS kaggle_id",
        "id AS row_no",
        "'Title' AS title",
        """ "[{'name': 'War'}]" AS genres""",
    )
    for n_users in (400, 2_000):
        ratings = spark.range(5 * n_users).selectExpr(
            "id DIV 5 AS user_id", "id % 5 AS movie_id", "4D AS rating", "1L AS epoch_s"
        )
        rows = (
            rater_profiles(metadata, ratings)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
        assert [row[1:-1] for row in rows] == [(5, 4.0, 1, 4.0, "War")] * n_users
        assert max(Counter(row.task for row in rows).values()) < 150
