"""Corpus table schemas, with helpers for reading, keying and joining the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinefold.functions.names import column, sanitize_column_names
from cinefold.operators.skew import Salting, repartition_small_input

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return repartition_small_input(df, df.columns[0])


def in_fold(id_col: str, fold: int, n_folds: int) -> Column:
    """Return whether the id string's CRC-32 modulo ``n_folds`` equals ``fold``. False for null ids."""
    return (F.crc32(column(id_col).cast("string")) % n_folds).eqNullSafe(fold)


def hash_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key from the id and a hash of the text.

    The key distinguishes documents with null or duplicate ids. Exact duplicates share a key.
    """
    return F.struct(
        column(id_col).alias("id"), F.xxhash64(column(text_col)).alias("text_hash")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any in ``df``, ignoring case."""
    return sanitize_column_names([base_name], df.columns)[base_name]


def add_lookup_column(
    docs: DataFrame, key: Column, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Add or replace ``output_col`` by left-joining the key-value table ``lookup`` on ``key``.

    Keys in ``lookup`` must be unique. Hot keys, such as those from duplicates or null ids, are salted.
    Detecting them takes an extra scan of ``docs``.
    """
    key_col, value_col, salt_col = (
        unique_column_name(docs, f"attached_{suffix}")
        for suffix in ("key", "value", "salt")
    )
    keyed = docs.withColumn(key_col, key)
    lookup = lookup.toDF(key_col, value_col)
    join_keys = [key_col]
    salting = Salting.measure(
        keyed.select(F.xxhash64(key_col).alias("key_hash")), "key_hash"
    )
    if salting.hot:
        n_salts = F.when(
            F.xxhash64(key_col).isin(salting.hot), salting.slices
        ).otherwise(1)
        keyed = keyed.withColumn(salt_col, F.pmod(F.spark_partition_id(), n_salts))
        join_keys = [key_col, salt_col]
        # Equal keys of different types would hash differently.
        lookup = lookup.withColumn(
            key_col, F.col(key_col).cast(keyed.schema.toNullable()[key_col].dataType)
        )
        lookup = lookup.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
    return (
        keyed.join(lookup, join_keys, "left")
        .withColumn(output_col, F.col(value_col))
        .drop(*join_keys, value_col)
    )
