"""An exact edit-distance join that avoids an all-pairs comparison.

Each name is split into ``distance + 2`` segments. An edit affects at most one segment, so any name
within that distance contains two of them unchanged, at a bounded offset. Joining on these segment
pairs generates the candidates, and only those are compared. This extends the partition scheme of
Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2011), from one matching segment to two.

When many names share a segment pair, such as the titles of a long series, they are joined on their
deletion neighbourhoods instead: the strings obtained by deleting up to ``distance`` characters.
This is also exact, and its cost scales with the number of names rather than the number of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.names import typed_literal
from cinefold.operators.skew import is_small
from cinefold.scratch import snapshot

_ALIGNMENT = "array<struct<piece1:int, piece2:int, shift1:int, shift2:int, growth:int>>"


def _enumerate_alignments(n_segments: int, max_edits: int) -> list[dict[str, int]]:
    """List all alignments of two unchanged segments after up to ``max_edits`` edits to the others."""
    deltas = range(-max_edits, max_edits + 1)
    alignments = []
    for first, second in combinations(range(n_segments), 2):
        gap_sizes = (first, second - first - 1, n_segments - second - 1)
        for before, between, after in product(
            *(deltas if n else [0] for n in gap_sizes)
        ):
            if abs(before) + abs(between) + abs(after) <= max_edits:
                shifts = {"shift1": before, "shift2": before + between}
                length_delta = before + between + after
                alignments.append(
                    {
                        "piece1": first,
                        "piece2": second,
                        **shifts,
                        "growth": length_delta,
                    }
                )
    return alignments


def _segment_signatures(name_col: str, n_segments: int, max_edits: int) -> Column:
    """Generate segment-pair hashes that match any name within ``max_edits`` edits of ``name_col``."""

    def build_signature(alignment: Column) -> Column:
        length = F.length(name_col) - alignment["growth"]

        def extract_segment(segment_idx: Column, shift: Column) -> Column:
            start, end = (
                F.floor(length * n / n_segments).cast("int")
                for n in (segment_idx, segment_idx + 1)
            )
            return F.substring(name_col, start + shift + 1, end - start)

        first = alignment["piece1"]
        second = alignment["piece2"]
        return F.xxhash64(
            length,
            first,
            second,
            extract_segment(first, alignment["shift1"]),
            extract_segment(second, alignment["shift2"]),
        )

    hashes = F.transform(
        typed_literal(_enumerate_alignments(n_segments, max_edits), _ALIGNMENT),
        build_signature,
    )
    return F.explode(F.array_distinct(hashes))


def _deletion_signatures(name_col: str, max_edits: int) -> Column:
    """Hash every string obtained by deleting up to ``max_edits`` characters from ``name_col``."""

    def generate_deletions(text: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(text) + 1)
        return F.transform(positions, lambda pos: F.overlay(text, F.lit(""), pos, 1))

    variants = F.array(name_col)
    for _ in range(max_edits):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_deletions))
        )
    return F.explode(F.transform(variants, lambda text: F.xxhash64(text)))


def _find_hot_signatures(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Return the signatures with more candidate pairs than estimated deletion variants."""
    avg_variants = F.avg(F.pow(F.length("name") + 1, max_edits) / factorial(max_edits))
    left_counts = left.groupBy(*keys).agg(
        F.count("*").alias("n_left"), avg_variants.alias("variants")
    )
    joined_counts = left_counts.join(
        right.groupBy(*keys).agg(F.count("*").alias("n_right")), list(keys)
    )
    return joined_counts.filter(
        "double(n_left) * n_right > (n_left + n_right) * variants"
    ).select(*keys)


def fuzzy_match_names(
    probes: DataFrame, index: DataFrame, max_distance: int, on: Sequence[str] = ()
) -> DataFrame:
    """Match each ``name`` in ``probes`` to all names in ``index`` within ``max_distance`` edits.

    The ``on`` columns must match exactly. Returns distinct rows of ``on, name, other_name,
    edit_distance``. Names are deduplicated before the join. ``probes`` generates about seven
    times as many signatures per name, so it should be the smaller side.
    """
    n_segments = max_distance + 2
    join_keys = [*on, "_signature"]

    def add_signatures(names_df: DataFrame, max_edits: int) -> DataFrame:
        distinct_df = names_df.select(*on, "name").dropna().distinct()
        return distinct_df.withColumn(
            "_signature", _segment_signatures("name", n_segments, max_edits)
        )

    def replace_hot_signatures(names_df: DataFrame, hot_keys: DataFrame) -> DataFrame:
        hot_names_df = (
            names_df.join(hot_keys, join_keys, "left_semi")
            .drop("_signature")
            .distinct()
        )
        deletions_df = hot_names_df.withColumn(
            "_signature", _deletion_signatures("name", max_distance)
        )
        return names_df.join(hot_keys, join_keys, "left_anti").unionByName(deletions_df)

    left = add_signatures(probes, max_distance)
    right = add_signatures(index, 0)
    if (
        not is_small(index)
        and (
            hot_keys := snapshot(
                _find_hot_signatures(left, right, join_keys, max_distance)
            )
        ).rows
    ):
        left = replace_hot_signatures(left, hot_keys.data)
        right = replace_hot_signatures(right, hot_keys.data)
    candidates = left.join(right.withColumnRenamed("name", "other_name"), join_keys)
    distance = F.levenshtein("name", "other_name", max_distance).alias("edit_distance")
    return (
        candidates.select(*on, "name", "other_name", distance)
        .filter("edit_distance >= 0")
        .distinct()
    )
