"""Parquet directories hash-bucketed by key, so joins and aggregations on that key avoid a shuffle.

Spark only supports bucketing for catalog tables, so each read or write registers a short-lived
external table. Only the files persist, and any later session can read them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinefold.functions.names import column, quoted


class BucketSpec(NamedTuple):
    """A bucketing scheme. Tables with the same ``n_buckets`` and key type co-locate equal keys."""

    key: str
    n_buckets: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write one sorted file per bucket to a new directory."""
        writer = df.repartition(self.n_buckets, column(self.key)).write.bucketBy(
            self.n_buckets, self.key
        )
        with _temp_table_name(df.sparkSession) as name:
            writer.sortBy(self.key).saveAsTable(name, "parquet", path=path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the bucketed directories at ``path``, which may be a glob."""
        columns_ddl = schema.toNullable().toDDL()
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        storage_ddl = f"USING parquet CLUSTERED BY ({quoted(self.key)}) INTO {self.n_buckets:d} BUCKETS"
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({columns_ddl}) {storage_ddl} LOCATION '{escaped_path}'"
            )
            return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"cinefold_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
