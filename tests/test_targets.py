"""Warehouse and database loads are atomic, audited and idempotent."""

from __future__ import annotations

import math
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cinefold import scratch
from cinefold.sources import targets
from cinefold.sources.merged_table import MergedTable
from cinefold.sources.warehouse import Route
from tests.comparison import assert_rows


def test_schema_evolution_rejects_type_changes(spark, warehouse):
    warehouse.append("numbers", spark.range(1))
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        warehouse.append(
            "numbers", spark.sql("SELECT 'one' AS id, 1 AS more"), evolve=True
        )


def test_labelled_load_is_idempotent(spark, warehouse):
    loads = [
        warehouse.append("numbers", spark.range(n), label="batch-1") for n in (3, 9)
    ]
    assert loads[0] == loads[1]
    assert warehouse.read("numbers").count() == 3


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.append("numbers", spark.range(1))
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        warehouse.append("numbers", spark.range(1).selectExpr("string(id) AS id"))


def test_write_fails_on_unrouted_rows(spark, warehouse):
    small = Route("small", F.expr("id < 2"), ["id"])
    large = Route("large", F.expr("id > 2"), ["id"])
    with pytest.raises(ValueError, match="1 rows meet"):
        warehouse.write(spark.range(4), [small, large], "append")
    assert not warehouse.exists("small")
    warehouse.write(spark.range(2), [small, large], "append")
    assert (warehouse.read("small").count(), warehouse.read("large").count()) == (2, 0)


def test_merges_aggregate_correctly_before_and_after_compaction(spark, warehouse):
    def make_counts_df(n_rows: int):
        return spark.range(n_rows).selectExpr("nullif(id, 0) AS key", "1L AS n")

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = MergedTable(warehouse, "totals", ["key"], sum_by_key, compact_after=3)
    table.create(make_counts_df(100))
    batch_sizes = [100]
    for size in (2, 120, 3, 1):
        table.merge(make_counts_df(size), label=f"size-{size}")
        table.merge(make_counts_df(2), label="size-2")
        batch_sizes.append(size)
        keys = range(max(batch_sizes))
        assert_rows(
            table.read(),
            [(key or None, sum(key < n for n in batch_sizes)) for key in keys],
        )
    assert [load.mode for load in warehouse.current("totals")] == ["replace", "merge"]
    with pytest.raises(ValueError, match="only its MergedTable"):
        warehouse.read("totals")
    assert warehouse.superseded("totals") == [
        load.path for load in warehouse.history("totals")[:4]
    ]


def test_lookup_prunes_partitions_by_key(spark, warehouse):
    table = MergedTable(warehouse, "seen", ["id"], lambda df: df.distinct())
    table.create(spark.range(100), n_parts=8)
    table.merge(spark.range(50, 150))
    keys_df = spark.range(70, 71)
    (partition_id,) = keys_df.select(warehouse.current("seen")[0].split.part()).first()
    other_partition_files = [
        file
        for file in Path(warehouse.root.path).rglob("*.parquet")
        if file.parent.name != f"_part={partition_id}"
    ]
    for file in other_partition_files:
        file.write_text("deliberately corrupted")
    assert len(other_partition_files) == 14
    assert_rows(table.lookup(keys_df), [(70,)])
    assert table.lookup(keys_df.limit(0)).isEmpty()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
