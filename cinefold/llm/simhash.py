"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's word shingles (Charikar,
STOC 2002). If two fingerprints differ in at most ``radius`` bits, their lower halves differ in at most
``radius // 2`` or their upper halves in at most ``(radius - 1) // 2``. Each half is therefore indexed
separately, and a fingerprint probes the small Hamming ball around each of its halves (Norouzi, Punjani
and Fleet, CVPR 2012). Every candidate is verified on all 64 bits, and there are no false negatives.

Near duplicates concentrate in a few hot buckets. Searching a hot bucket is the same problem on the
remaining bits, so it is recursively indexed by their halves until no bucket exceeds the size limit.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.names import column, typed_literal
from cinefold.llm.arrays import find_runs
from cinefold.llm.ngrams import WHITE_SPACE, JoinedWords
from cinefold.llm.tables import add_lookup_column, row_key, unique_column_name
from cinefold.llm.words import make_text_udf
from cinefold.operators.graph import connected_components
from cinefold.operators.skew import Salting, salted_join
from cinefold.scratch import Snapshot, materialize, snapshot

N_BITS = 64
SEED = 42
MAX_RADIUS = 7
MAX_BROADCAST_BUCKETS = 1_000_000


def fingerprint(text: Column, width: int = 3) -> Column:
    """Return the SimHash of a text's ``width``-word shingles, including duplicates, as a signed long.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width``
    words forms one shingle. A bit is set if it is set in the XXH64 of over half of the shingles, so a
    null or wordless text returns 0. A very long text needs about ten times its size in task memory.
    """

    def fingerprint_batch(texts: list[bytes]) -> dict[str, np.ndarray]:
        bit_votes = np.zeros((len(texts), N_BITS), np.int64)
        for shingles in JoinedWords(texts, WHITE_SPACE).ngrams(width, keep_short=True):
            hashes, (starts, n_shingles) = shingles.xxh64(SEED), find_runs(
                shingles.owners
            )
            bit_counts = np.column_stack(
                [np.add.reduceat(hashes >> bit & 1, starts) for bit in range(N_BITS)]
            )
            bit_votes[shingles.owners[starts]] += (
                2 * bit_counts.view(np.int64) - n_shingles[:, None]
            )
        return {"bits": np.packbits(bit_votes > 0, bitorder="little").view("<i8")}

    return make_text_udf(fingerprint_batch, "bits: long")(text)["bits"]


def find_hamming_pairs(
    fingerprints: DataFrame, radius: int = 2, max_bucket: int = 256
) -> DataFrame:
    """Return ``a, b, distance`` for all ``fingerprint`` pairs ``a < b`` within Hamming distance ``radius``.

    ``fingerprints`` is scanned several times and must be deduplicated. Each lookup fetches at most
    ``max_bucket`` fingerprints; this limit affects the query plan but never the result.
    """
    if not 0 <= radius <= MAX_RADIUS or max_bucket < 2:
        raise ValueError(
            f"The radius must be from 0 to {MAX_RADIUS}, and a bucket must hold at least 2."
        )
    # A ``probe`` is its fingerprint with some bits flipped. Probes with no flips are also index entries.
    probes = fingerprints.selectExpr(
        "fingerprint", "fingerprint AS probe", "0 AS free_from"
    )
    matches, n_free_bits = [], N_BITS
    while True:
        n_free_bits //= 2
        probes = _expand_hamming_probes(probes, n_free_bits, radius)
        if 1 << n_free_bits <= max_bucket:
            break
        hot_buckets = snapshot(
            probes.groupBy("bucket")
            .count()
            .filter(F.col("count") > max_bucket)
            .drop("count")
        )
        if not hot_buckets.rows:
            break
        cold_probes, probes = _split_hot_buckets(probes, hot_buckets)
        matches.append(_match_probes(cold_probes, radius))
    return reduce(DataFrame.union, matches, _match_probes(probes, radius)).distinct()


def simhash_groups(
    docs: DataFrame,
    *,
    width: int = 3,
    radius: int = 2,
    max_bucket: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``key, id, fingerprint, component_id, is_first`` for each input row.

    Fingerprints are connected if they differ in at most ``radius`` bits. ``component_id`` is the
    smallest id in the connected component, and is null only if all its ids are null. ``is_first``
    flags the row with that id and its exact duplicates, with ties broken by the lowest text hash.
    Null and wordless texts have fingerprint 0 and are matched like any other. Identical fingerprints
    are deduplicated before matching. An empty input returns no rows, and other columns are ignored.
    The texts are read once and never shuffled.
    """
    signature = fingerprint(column(text_col), width).alias("fingerprint")
    members = materialize(
        docs.select(row_key(id_col, text_col).alias("key"), signature)
    )
    sort_key = F.struct(F.isnull("key.id").alias("no_id"), "key")
    fingerprints = materialize(
        members.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_hamming_pairs(fingerprints, radius, max_bucket)
    )
    labelled = fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_keys = labelled.groupBy("component").agg(F.min("first").alias("first"))
    with_canonical = salted_join(
        labelled.drop("first"), canonical_keys, "component", by="fingerprint"
    )
    joined = Salting.measure(members, "fingerprint").join(
        members, with_canonical, by=None
    )
    return joined.selectExpr(
        "key",
        "key.id",
        "fingerprint",
        "first.key.id AS component_id",
        "first.key = key AS is_first",
    )


def deduplicate_by_group(
    docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Filter ``docs`` to the rows ``simhash_groups`` flagged ``is_first``, including their exact duplicates."""
    flag_col = unique_column_name(docs, "is_copy")
    duplicates = groups.filter("NOT is_first").select("key", F.lit(True)).distinct()
    return (
        add_lookup_column(docs, row_key(id_col, text_col), duplicates, flag_col)
        .filter(F.isnull(flag_col))
        .drop(flag_col)
    )


def _expand_hamming_probes(probes: DataFrame, half_bits: int, radius: int) -> DataFrame:
    """Split the bits not yet in the ``bucket`` key in half, and probe the Hamming ball around each half."""

    def build_flip_masks(offset: int, ball_radius: int) -> list[dict[str, int]]:
        flipped_bits = (
            bits
            for n in range(ball_radius + 1)
            for bits in combinations(range(half_bits), n)
        )
        return [
            {"at": offset, "flips": sum(1 << bit for bit in bits)}
            for bits in flipped_bits
        ]

    masks_by_radius = [
        build_flip_masks(0, r // 2) + build_flip_masks(half_bits, (r - 1) // 2)
        for r in range(radius + 1)
    ]
    remaining_radius = radius - F.bit_count(F.expr("fingerprint ^ probe"))
    masks = typed_literal(
        masks_by_radius, "array<array<struct<at: int, flips: long>>>"
    )[remaining_radius]
    return (
        probes.select("fingerprint", "probe", "free_from", F.inline(masks))
        .withColumn("moved", F.expr("probe ^ shiftleft(flips, free_from + at)"))
        # Matching is symmetric, so each pair only needs to be probed in one direction.
        .filter("probe != fingerprint OR moved <= probe")
        .selectExpr(
            "fingerprint",
            "moved AS probe",
            f"free_from + {half_bits} - at AS free_from",
        )
        .withColumn(
            "bucket",
            F.expr(
                f"xxhash64(probe | shiftleft({(1 << half_bits) - 1}L, free_from), free_from)"
            ),
        )
    )


def _split_hot_buckets(
    probes: DataFrame, hot_buckets: Snapshot
) -> tuple[DataFrame, DataFrame]:
    """Split probes into ``(cold, hot)`` by whether their bucket is in ``hot_buckets``."""
    if hot_buckets.rows <= MAX_BROADCAST_BUCKETS:
        salting, buckets = Salting("bucket"), F.broadcast(hot_buckets.data)
    else:
        salting, buckets = Salting.measure(probes, "bucket"), hot_buckets.data
    cold, hot = (
        salting.join(probes, buckets, "fingerprint", how)
        for how in ("left_anti", "left_semi")
    )
    return cold, materialize(hot.drop("bucket"))


def _match_probes(probes: DataFrame, radius: int) -> DataFrame:
    index = probes.filter("probe = fingerprint").selectExpr(
        "bucket", "fingerprint AS found"
    )
    candidates = probes.join(index, "bucket").selectExpr(
        "least(fingerprint, found) AS a",
        "greatest(fingerprint, found) AS b",
        "bit_count(fingerprint ^ found) AS distance",
    )
    return candidates.filter(F.col("distance").between(1, radius))
