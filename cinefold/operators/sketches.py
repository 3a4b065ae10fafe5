"""Fixed-size sketches that keep shuffles small regardless of cardinality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers give distinct counts a standard error of about 0.8%.
DISTINCT_PRECISION = 14
COUNTER_BITS = 16


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate a non-null column into a HyperLogLog sketch, mergeable with ``hll_union_agg``."""
    # Hashing first also counts empty strings, which the sketch would otherwise skip.
    return F.hll_sketch_agg(F.xxhash64(value), DISTINCT_PRECISION)


def frequent_values(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Return ``col, n_rows, total_rows`` for values in at least ``min_share`` of the non-null rows.

    The first pass counts rows in 2^16 hash buckets. A frequent value must fall in a frequent
    bucket, and there are at most 1 / ``min_share`` of those. The second pass counts only the
    values in those buckets, which avoids shuffling the long tail of rare values.
    """
    bucket = F.shiftrightunsigned(F.hash(col), 32 - COUNTER_BITS)
    bucketed = df.select(col, bucket.alias("_counter")).dropna()
    bucket_counts = bucketed.groupBy("_counter").count().toArrow().to_pydict()
    total_rows = sum(bucket_counts["count"])
    min_count = min_share * total_rows * (1 - 1e-12)
    frequent_buckets = [
        idx
        for idx, n in zip(bucket_counts["_counter"], bucket_counts["count"])
        if n >= min_count
    ]
    return (
        bucketed.filter(F.col("_counter").isin(frequent_buckets))
        .groupBy(col)
        .agg(
            F.count("*").alias("n_rows"),
            F.lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .filter(F.col("n_rows") >= min_count)
    )
