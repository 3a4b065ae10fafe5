"""Partition sizing and key salting to mitigate data skew, especially in joins.

Adaptive query execution cannot split a skewed join whose other side is aggregated on the same key.
That is the usual pattern for joining per-film metrics to ratings, so hot keys are salted explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.names import column

MAX_HOT_KEYS = 1_000
MIN_HOT_ROWS = 1_000
MAX_SALT_BUCKETS = 2_048
ROWS_PER_TASK = 500_000

_MIN_ROWS_PER_TASK = 10_000
_REPARTITION_BYTES_RANGE = range(1 << 20, 1 << 30)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(df: DataFrame, n_rows: int) -> int:
    """Estimate a partition count for ``n_rows`` that utilizes the cores, with at most ``ROWS_PER_TASK`` rows each.

    Spark sizes partitions by compressed bytes, a poor proxy for the memory needed to sort or aggregate
    narrow rows, and never exceeds the session's configured partition count.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(
        min(parallelism, n_rows // _MIN_ROWS_PER_TASK), n_rows // ROWS_PER_TASK + 1
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the planner's estimate of the total input size of ``df``, in bytes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_small(df: DataFrame) -> bool:
    """Check whether the total input size of ``df`` is within the session's auto-broadcast threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_input_bytes(df) <= conf.autoBroadcastJoinThreshold()


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input with few files across all cores before expensive per-row work.

    Each Parquet row group is read by a single task. Large tables have enough row groups and are left as is.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_input_bytes(df) in _REPARTITION_BYTES_RANGE
        and 2 * len(df.inputFiles()) <= parallelism
    ):
        return df.repartition(parallelism, key)
    return df


@dataclass(frozen=True)
class Salting:
    """Splits each ``hot`` value of ``key`` into ``slices`` salt buckets, identified by ``_salt``."""

    key: str
    hot: Sequence[Any] = ()
    slices: int = 1

    @classmethod
    def measure(cls, df: DataFrame, key: str) -> Salting:
        """Detect the hot values of a single key column."""
        return cls.measure_each(df, key)[0]

    @classmethod
    def measure_each(cls, df: DataFrame, *keys: str) -> list[Salting]:
        """Detect the hot values of each key column in one pass over ``df``. Small inputs are skipped.

        A value is hot if it alone would fill a quarter of a shuffle partition. Only the top
        ``MAX_HOT_KEYS`` per key are salted; any value beyond that has less than 0.1% of the rows.
        """
        if is_small(df):
            return [cls(key) for key in keys]
        n_buckets = min(4 * shuffle_partitions(df), MAX_SALT_BUCKETS)
        key_cols = list(map(column, keys))
        key_index = F.array_position(F.array(*map(F.grouping, key_cols)), 0) - 1
        counts = df.groupingSets([[key] for key in key_cols], *key_cols).agg(
            key_index.alias("_place"), F.count("*").alias("_n")
        )
        hot_threshold = F.greatest(
            counts.agg(F.sum("_n")).scalar() / len(keys) / n_buckets,
            F.lit(MIN_HOT_ROWS),
        )
        hot_counts = counts.filter(F.col("_n") >= hot_threshold)
        top_rows = hot_counts.orderBy(F.desc("_n"), *key_cols).take(
            MAX_HOT_KEYS * len(keys)
        )
        hot_values = [
            [row[i] for row in top_rows if row["_place"] == i] for i in range(len(keys))
        ]
        return [cls(key, values, n_buckets) for key, values in zip(keys, hot_values)]

    @property
    def join_keys(self) -> list[str]:
        return [self.key, "_salt"] if self.hot else [self.key]

    @cached_property
    def is_hot(self) -> Column:
        """Whether a row has one of the hot keys. Never null."""
        non_null_keys = [value for value in self.hot if value is not None]
        is_match = (
            F.isnotnull(column(self.key)) & column(self.key).isin(non_null_keys)
            if non_null_keys
            else F.lit(False)
        )
        return is_match | F.isnull(column(self.key)) if None in self.hot else is_match

    @cached_property
    def _width(self) -> Column:
        return F.when(self.is_hot, self.slices).otherwise(1)

    def scatter(self, df: DataFrame, by: str | None = None) -> DataFrame:
        """Assign each row a salt by hashing the ``by`` column, or the partition ID if it is omitted.

        Unlike a random salt, both are deterministic across task retries.
        """
        if not self.hot:
            return df
        return df.withColumn(
            "_salt", F.pmod(F.hash(by or F.spark_partition_id()), self._width)
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt bucket of its key."""
        if not self.hot:
            return lookup
        return lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._width - 1))
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        by: str | None,
        how: str = "inner",
        tasks: int | None = None,
    ) -> DataFrame:
        """Perform a salted inner or left (outer, semi, anti) join, using ``tasks`` partitions if given."""
        df, lookup = self.scatter(df, by), self.replicate(lookup)
        if tasks:
            df, lookup = (
                side.repartition(tasks, *self.join_keys).hint("merge")
                for side in (df, lookup)
            )
        return df.join(lookup, self.join_keys, how).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    by: str,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` (many rows per key) to ``lookup`` (few per key), salting hot keys on the ``by`` column.

    ``df`` is scanned twice, so it should be materialized or cheap to recompute.
    """
    return Salting.measure(df, key).join(df, lookup, by, how, tasks)
