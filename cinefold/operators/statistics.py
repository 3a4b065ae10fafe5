"""Exact summary statistics for numeric columns. Null, NaN and infinite values are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.names import column
from cinefold.functions.numbers import is_finite
from cinefold.operators.ordering import running_total


def _finite_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(column(col).cast("double").alias("value")).filter(
        is_finite(F.col("value"))
    )


def rank_frequencies(frequencies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add cumulative counts for ``quantile`` to a ``keys, value, n`` table with one row per distinct value.

    This avoids Spark's exact ``percentile``, which collects all of a group's distinct values in one task.
    """
    return running_total(frequencies, keys, ["value"], F.col("n"), "reached")


def quantile(probability: float) -> Column:
    """Aggregate the output of ``rank_frequencies`` to an exact, linearly interpolated quantile."""
    position = f"{probability:e} * (reached_all - 1)"
    lower = F.expr(f"min(value) FILTER (WHERE reached > floor({position}))")
    upper = F.expr(f"min(value) FILTER (WHERE reached > ceil({position}))")
    interpolated = lower + (upper - lower) * F.expr(
        f"max({position} - floor({position}))"
    )
    return F.when(lower == upper, lower).otherwise(interpolated)


def describe_numeric(df: DataFrame, col: str) -> DataFrame:
    """Return one row of ``n_values, mean, std, min, q25, q50, q75, max``, using sample standard deviation."""
    frequencies = _finite_values(df, col).groupBy("value").agg(F.count("*").alias("n"))
    ranked = rank_frequencies(frequencies, [])
    mean = F.expr("sum(value * n) / sum(n)")
    centered = ranked.withColumn(
        "deviation", F.col("value") - ranked.agg(mean).scalar()
    )
    return centered.agg(
        F.expr("zeroifnull(sum(n))").alias("n_values"),
        mean.alias("mean"),
        F.expr("sqrt(try_divide(sum(n * deviation * deviation), sum(n) - 1))").alias(
            "std"
        ),
        F.min("value").alias("min"),
        *(quantile(percent / 100).alias(f"q{percent}") for percent in (25, 50, 75)),
        F.max("value").alias("max"),
    )


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Return ``bin_no, lower_edge, upper_edge, n_values`` for equal-width bins from min to max.

    The last bin includes the maximum. A constant column is given a range of 1, and a column
    without values produces no bins.
    """
    values = _finite_values(df, col)
    low, high = values.agg(F.min("value"), F.max("value")).first()
    all_bins = df.sparkSession.range(0 if low is None else bins, numPartitions=1)
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5
    bin_expr = F.least(
        F.floor(bins * (F.col("value") - low) / (high - low)), F.lit(bins - 1)
    )
    bin_no = F.col("bin_no")
    return (
        values.select(bin_expr.alias("bin_no"), F.lit(1).alias("n"))
        .union(all_bins.selectExpr("id", "0"))
        .groupBy("bin_no")
        .agg(F.sum("n").alias("n_values"))
        .select(
            bin_no.cast("int"),
            (low + bin_no * (high - low) / bins).alias("lower_edge"),
            (low + (bin_no + 1) * (high - low) / bins).alias("upper_edge"),
            "n_values",
        )
    )
