"""Helpers for starting streaming jobs and backfilling them from stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cinefold.scratch import scratch_location
from cinefold.sources.deliveries import split_by_range
from cinefold.sources.warehouse import Warehouse

_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_job(
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, label)`` for each micro-batch. A replayed batch keeps its label.

    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the job processes all available
    data and stops. The checkpoint is stored inside the warehouse to keep it in sync with the tables.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"{name}-{batch_id}")
        )
        .option("checkpointLocation", (warehouse.root / "_progress" / name).path)
        .trigger(**trigger)
        .start()
    )


@contextmanager
def state_settings(
    spark: SparkSession, partitions: int | None = None
) -> Iterator[None]:
    """Temporarily configure the session for starting a job whose state is too large for the heap.

    Uses RocksDB unless a state store provider is already set. ``partitions`` is the number of state
    partitions (default: the shuffle partition count). Neither can change after the job's first run.
    """
    original_conf = {
        key: spark.conf.get(key, None) for key in (_PARTITIONS, _STATE_STORE)
    }
    spark.conf.set(_PARTITIONS, partitions or spark.conf.get(_PARTITIONS))
    spark.conf.set(_STATE_STORE, original_conf[_STATE_STORE] or _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def replay(
    start_query: Callable[..., StreamingQuery],
    tables: Sequence[DataFrame],
    n_batches: int = 2,
) -> None:
    """Backfill a job from stored ``tables``, each ordered by the sequence number in its first column.

    Rows are written to watched directories in batches. After each batch, ``start_query`` is called with
    one stream per table. The job processes the available data and stops, then resumes on the next call.
    """
    spark = tables[0].sparkSession
    input_dirs = [scratch_location(spark, "inbox").path for _ in tables]
    for batch_dfs in zip(
        *(split_by_range(table, table.columns[0], n_batches) for table in tables)
    ):
        streams = []
        for batch_df, input_dir in zip(batch_dfs, input_dirs):
            batch_df.write.mode("append").parquet(input_dir)
            streams.append(spark.readStream.schema(batch_df.schema).parquet(input_dir))
        start_query(*streams).awaitTermination()
