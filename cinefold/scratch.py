"""Checkpoint intermediate results to storage that survives executor loss.

Lineage is truncated by writing Parquet under the shared directory set in ``spark.checkpoint.dir``.
This also gives the planner accurate size statistics and enables column pruning downstream.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinefold.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}
_pending_cleanup: ContextVar[list[Location] | None] = ContextVar(
    "to_release", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_location(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path in this run's scratch directory, which is deleted on application exit."""
    run_key = spark.sparkContext.applicationId, shared_folder(spark)
    if run_key not in _run_folders:
        folder = Location(spark, run_key[1]) / f"cinefold-{uuid.uuid4().hex}"
        folder.make_folder()
        folder.remove_on_exit()
        _run_folders[run_key] = folder.path
    return Location(spark, _run_folders[run_key]) / f"{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Snapshot:
    """A materialized intermediate table and the metrics observed while writing it."""

    data: DataFrame
    rows: int
    figures: dict[str, Any]
    _location: Location

    def release(self) -> None:
        """Delete the snapshot's files. Call only when ``data`` is no longer needed."""
        self._location.remove()


def snapshot(df: DataFrame, **figures: Column) -> Snapshot:
    """Write ``df`` to scratch storage, computing the aggregates in ``figures`` in the same pass."""
    spark = df.sparkSession
    location = scratch_location(spark, "snapshot")
    if (tracked_locations := _pending_cleanup.get()) is not None:
        tracked_locations.append(location)
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in figures.items()]
    df.observe(observation, F.expr("count(1) AS _rows"), *metric_exprs).write.parquet(
        location.path
    )
    metrics = dict(observation.get)
    snapshot_df = spark.read.schema(df.schema).parquet(location.path)
    return Snapshot(snapshot_df, metrics.pop("_rows"), metrics, location)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame that reads the result from scratch storage."""
    return snapshot(df).data


@contextmanager
def intermediate_tables() -> Iterator[list[Snapshot]]:
    """Release the snapshots this thread creates in the block, except those added to the yielded list."""
    tracked_locations, retained_snapshots = [], []
    token = _pending_cleanup.set(tracked_locations)
    try:
        yield retained_snapshots
    finally:
        _pending_cleanup.reset(token)
        for location in set(tracked_locations) - {
            table._location for table in retained_snapshots
        }:
            location.remove()
